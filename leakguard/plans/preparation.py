"""Jobs that clean, de-duplicate and split the flow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard.operators.clean import clamp_flag as clamp_flag_expr
from leakguard.operators.clean import clean_table as clean_table_op
from leakguard.operators.clean import coerce_numeric as coerce_expr
from leakguard.functions.text import normalize_category
from leakguard.operators.duplicates import dedup_keep_first as dedup_op
from leakguard.operators.duplicates import distinct_keys as distinct_keys_op
from leakguard.operators.prepare import PreparedSplits, prepare_splits as prepare_op
from leakguard.operators.reports import combine_single_rows
from leakguard.operators.split import assign_stratified_split
from leakguard.operators.twins import remove_twins, twin_group_pairs, twin_label_pairs
from leakguard.functions.nulls import null_safe_equal
from leakguard.roles import DEFAULT_SEED, DEFAULT_VAL_FRACTION, FLOW_ROLES
from leakguard.sources.tables import read_table

ROLES = FLOW_ROLES


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_train")


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_test")


def select_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every flow column and its position among features without leak columns."""
    columns = _train(spark, folder).columns
    numeric = ROLES.numeric(columns, include_leak=False)
    features = numeric + ROLES.categoricals(columns)
    position = {c: i for i, c in enumerate(features)}
    rows = [(c, ROLES.role_of(c), position.get(c)) for c in columns]
    schema = T.StructType([T.StructField("column_name", T.StringType(), False),
                           T.StructField("role", T.StringType(), False),
                           T.StructField("feature_position", T.IntegerType(), True)])
    return spark.createDataFrame(rows, schema)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow_train row with the constant cleaning rules applied."""
    return clean_table_op(_train(spark, folder), ROLES)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The FTP command count parsed from text; junk becomes null, nothing is filled."""
    return _train(spark, folder).select("id", coerce_expr(F.col("ct_ftp_cmd")).alias("ct_ftp_cmd"))


def clamp_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The FTP login flag with null as 0 and values above 1 as 1."""
    return _train(spark, folder).select("id", clamp_flag_expr(F.col("is_ftp_login"))
                                        .alias("is_ftp_login"))


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol, service and state stripped and lowercased, for train and test rows."""
    def norm(df: DataFrame, origin: str) -> DataFrame:
        return df.select(F.lit(origin).alias("origin"), "id",
                         *[normalize_category(F.col(c)).alias(c) for c in ROLES.categorical])
    return norm(_train(spark, folder), "train").unionByName(norm(_test(spark, folder), "test"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned train rows without copies: smallest id per group and the group size."""
    train = clean_table_op(_train(spark, folder), ROLES)
    key = ROLES.dedup_key(train.columns)
    return dedup_op(train, key, ROLES.id).select("id", "label", "n_copies")


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct predictor tuples of the cleaned test table with their row counts."""
    test = clean_table_op(_test(spark, folder), ROLES)
    return distinct_keys_op(test, ROLES.predictors(test.columns))


def remove_test_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned train rows (id, label) whose predictors equal no cleaned test row's."""
    train = clean_table_op(_train(spark, folder), ROLES)
    test = clean_table_op(_test(spark, folder), ROLES)
    return remove_twins(train, test, ROLES.predictors(train.columns)).select("id", "label")


def twin_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Training twins of test rows counted by (train label, test label)."""
    train = clean_table_op(_train(spark, folder), ROLES)
    test = clean_table_op(_test(spark, folder), ROLES)
    return twin_label_pairs(train, test, ROLES.predictors(train.columns), ROLES.target)


def twin_pairs_by_attack_family(spark: SparkSession, folder: str) -> DataFrame:
    """Training twins of test rows counted by attack family and label on each side."""
    train = clean_table_op(_train(spark, folder), ROLES)
    test = clean_table_op(_test(spark, folder), ROLES)
    pairs = twin_group_pairs(train, test, ROLES.predictors(train.columns),
                             {"attack_cat": ("train_family", "test_family"), "label": ("train_label", "test_label")})
    return pairs.select("train_family", "train_label", "test_family", "test_label", "n_train_rows")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """All flow_train rows split 80/20 into train and val with exact class quotas."""
    rows = _train(spark, folder).select("id", "label")
    return assign_stratified_split(rows, "id", "label", DEFAULT_SEED, DEFAULT_VAL_FRACTION)


def prepared(spark: SparkSession, folder: str) -> PreparedSplits:
    return prepare_op(_train(spark, folder), _test(spark, folder), ROLES,
                      DEFAULT_SEED, DEFAULT_VAL_FRACTION)


def prepare_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned train, validation and frozen test rows with their split."""
    return prepared(spark, folder).frame


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Size and class shares of each prepared split."""
    return split_balance_of(prepared(spark, folder).frame)


def split_balance_of(frame: DataFrame) -> DataFrame:
    names = spark_literal_splits(frame)
    counts = frame.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 0).alias("n0"),
        F.count_if(F.col("label") == 1).alias("n1"))
    out = names.join(counts, "split", "left")
    return out.select(
        "split",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.try_divide(F.col("n0"), F.col("n")).cast("double").alias("normal_share"),
        F.try_divide(F.col("n1"), F.col("n")).cast("double").alias("attack_share"))


def spark_literal_splits(frame: DataFrame) -> DataFrame:
    return frame.sparkSession.createDataFrame([("train",), ("val",), ("test",)], "split string")


def split_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row: the row funnel of prepare_splits and each split's attack share."""
    train_raw, test_raw = _train(spark, folder), _test(spark, folder)
    prep = prepare_op(train_raw, test_raw, ROLES, DEFAULT_SEED, DEFAULT_VAL_FRACTION)
    return manifest_of(prep, train_raw, test_raw, "is_ftp_login")


def manifest_of(prep: PreparedSplits, train_raw: DataFrame, test_raw: DataFrame,
                flag_col: str) -> DataFrame:
    """The split manifest row: raw sizes, the largest raw flag before clamping,
    the funnel counts, per-split sizes and attack shares, seed and fraction."""
    spark = prep.frame.sparkSession
    funnel = spark.createDataFrame(
        [(prep.duplicates_removed, prep.twins_removed, prep.rows_kept,
          prep.seed, float(prep.val_fraction))],
        "duplicates_removed long, twins_removed long, rows_kept long, seed int, "
        "val_fraction double")
    raw_train = train_raw.agg(F.count(F.lit(1)).alias("raw_train_rows"),
                              F.max(flag_col).cast("int").alias("ftp_login_max_raw"))
    raw_test = test_raw.agg(F.count(F.lit(1)).alias("raw_test_rows"))
    per_split = prep.frame.agg(*[
        expr for s in ("train", "val", "test") for expr in (
            F.count_if(F.col("split") == s).alias(f"{s}_rows"),
            F.round(F.try_divide(F.count_if((F.col("split") == s) & (F.col("label") == 1)),
                                 F.count_if(F.col("split") == s)).cast("double"), 4)
            .alias(f"{s}_attack_share"))])
    return combine_single_rows(raw_train, raw_test, funnel, per_split).select(
        "raw_train_rows", "raw_test_rows", "ftp_login_max_raw",
        "duplicates_removed", "twins_removed", "rows_kept",
        "train_rows", "train_attack_share", "val_rows", "val_attack_share",
        "test_rows", "test_attack_share", "seed", "val_fraction")


def train_val_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Predictor tuples shared by the prepared train and val splits, and any
    train or val row whose tuple occurs in test (must be none)."""
    frame = prepared(spark, folder).frame
    predictors = ROLES.predictors(_train(spark, folder).columns)
    tv = frame.where(F.col("split").isin("train", "val"))
    per_tuple = tv.groupBy(*predictors).agg(
        F.count_if(F.col("split") == "train").alias("nt"),
        F.count_if(F.col("split") == "val").alias("nv"))
    both = per_tuple.where((F.col("nt") > 0) & (F.col("nv") > 0)).agg(
        F.count(F.lit(1)).alias("n_tuples"),
        F.coalesce(F.sum("nt"), F.lit(0)).cast("long").alias("n_train_rows"),
        F.coalesce(F.sum("nv"), F.lit(0)).cast("long").alias("n_val_rows"))
    test_keys = frame.where(F.col("split") == "test").select(*predictors).distinct()
    names = [f"{c}__r" for c in predictors]
    test_keys = test_keys.select(*[F.col(c).alias(n) for c, n in zip(predictors, names)])
    shared = tv.join(test_keys, null_safe_equal(tv, test_keys, predictors, names), "left_semi")
    return combine_single_rows(both, shared.agg(F.count(F.lit(1)).alias("n_test_shared")))


def split_funnel_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The row funnel of prepare_splits per label: raw rows, duplicates and
    test twins removed, rows kept and how they fall into train and val, to
    show whether cleaning the training set shifts its class balance."""
    train_raw = _train(spark, folder)
    prep = prepare_op(train_raw, _test(spark, folder), ROLES, DEFAULT_SEED, DEFAULT_VAL_FRACTION)
    label = ROLES.target
    raw = train_raw.groupBy(label).agg(F.count(F.lit(1)).alias("raw_rows"))
    dd = prep.deduped.groupBy(label).agg(F.count(F.lit(1)).alias("deduped"),
                                         F.count_if(F.col("__twin")).alias("twins_removed"))
    sp = prep.frame.where(F.col("split").isin("train", "val")).groupBy(label).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "val").alias("val_rows"))
    out = raw.join(dd, label, "full").join(sp, label, "full")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select(
        F.col(label).cast("int").alias("label"), z("raw_rows").alias("raw_rows"),
        (z("raw_rows") - z("deduped")).alias("duplicates_removed"),
        z("twins_removed").alias("twins_removed"),
        (z("deduped") - z("twins_removed")).alias("rows_kept"),
        z("train_rows").alias("train_rows"), z("val_rows").alias("val_rows"))
