"""Jobs that fit preprocessing on training flows and turn flows into features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import features as feat
from leakguard.operators import variants as var
from leakguard.operators.clean import clean_table, fill_missing_level
from leakguard.operators.quantiles import approx_quantiles
from leakguard.plans.preparation import prepared
from leakguard.roles import DEFAULT_SEED, FLOW_ROLES
from leakguard.session import scratch_path, wide_rows
from leakguard.sources.fingerprints import file_fingerprints
from leakguard.sources.state_store import load_state, save_state
from leakguard.sources.tables import read_table, table_path

ROLES = FLOW_ROLES


def _clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return clean_table(read_table(spark, folder, name), ROLES)


def fit_on_train(spark: SparkSession, folder: str, include_leak: bool = False,
                 learn: str = "scales") -> feat.FittedState:
    """Fit numeric and categorical state on all cleaned flow_train rows."""
    return feat.fit(_clean(spark, folder, "flow_train"), ROLES, include_leak=include_leak,
                    learn=learn)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Training median of each numeric predictor and how many test values it fills."""
    train = _clean(spark, folder, "flow_train")
    test = _clean(spark, folder, "flow_test")
    columns = ROLES.numeric(train.columns)
    medians = feat.fit_medians(train, columns)
    kept = [c for c in columns if c in medians]
    nulls = test.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in kept]).collect()[0]
    rows = [(c, float(medians[c]), int(nulls[c])) for c in kept]
    return spark.createDataFrame(rows, "column_name string, median double, n_filled long")


def impute_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned test categories with missing as the level '__missing__'."""
    test = _clean(spark, folder, "flow_test")
    return test.select(ROLES.id, *[fill_missing_level(F.col(c)).alias(c)
                                   for c in ROLES.categoricals(test.columns)])


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Centre, quartiles and scale of each numeric predictor, fitted on training rows."""
    train = _clean(spark, folder, "flow_train")
    params = feat.fit_numeric(train, ROLES.numeric(train.columns))
    rows = [(p.column, p.median, p.q25, p.q75, p.scale) for p in params]
    return spark.createDataFrame(
        rows, "column_name string, center double, q25 double, q75 double, scale double")


def fold_rare_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every training level with its count and whether it keeps its own indicator."""
    train = _clean(spark, folder, "flow_train")
    vocab = feat.fit_vocabulary(train, ROLES.categoricals(train.columns))
    return vocab.select("column_name", "level", "n", "kept")


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """For each test row and categorical column, the indicator that is 1 (or null)."""
    state = fit_on_train(spark, folder, learn="levels")
    test = _clean(spark, folder, "flow_test")
    stacked = F.stack(F.lit(len(state.categorical)), *[
        x for c in state.categorical for x in (F.lit(c), feat.one_hot_feature(state, c))])
    return test.select(ROLES.id, stacked.alias("column_name", "feature"))


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Test categories as sorted-vocabulary codes, -1 for levels unseen in training."""
    state = fit_on_train(spark, folder, learn="levels")
    test = _clean(spark, folder, "flow_test")
    return feat.ordinal_codes(test.select(ROLES.id, *state.categorical), state, [ROLES.id])


def linear_features(spark: SparkSession, folder: str) -> DataFrame:
    """Long scaled one-hot features of every test flow, fitted on training flows."""
    state = fit_on_train(spark, folder)
    return linear_long(_clean(spark, folder, "flow_test"), state, [ROLES.id])


def linear_long(df: DataFrame, state: feat.FittedState, keep: list[str]) -> DataFrame:
    wide = feat.linear_transform(df, state, keep)
    return feat.to_long(wide, keep, state.linear_names())


def tree_features(spark: SparkSession, folder: str) -> DataFrame:
    """Long median-filled numerics and ordinal codes of every test flow."""
    state = fit_on_train(spark, folder, learn="medians")
    wide = feat.tree_transform(_clean(spark, folder, "flow_test"), state, [ROLES.id])
    return feat.to_long(wide, [ROLES.id], state.tree_names())


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered linear feature names; fails on names equal but for case."""
    state = fit_on_train(spark, folder, learn="names")
    rows = list(enumerate(state.linear_names()))
    return spark.createDataFrame(rows, "position int, feature string")


def unseen_level_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per column whose level training never saw or pooled, and where they go."""
    state = fit_on_train(spark, folder, learn="levels")
    test = _clean(spark, folder, "flow_test")
    test_levels = feat.level_counts(test, state.categorical).withColumnRenamed("n", "n_test")
    joined = test_levels.join(state.vocabulary.select("column_name", "level", "kept"),
                              ["column_name", "level"], "left")
    counts = joined.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("kept").isNull(), F.col("n_test"))), F.lit(0))
        .cast("long").alias("n_unseen"),
        F.coalesce(F.sum(F.when(F.col("kept") == F.lit(False), F.col("n_test"))), F.lit(0))
        .cast("long").alias("n_pooled"))
    pools = spark.createDataFrame([(c, state.pooled[c]) for c in state.categorical],
                                  "column_name string, has_pool boolean")
    return pools.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"),
        F.coalesce("n_pooled", F.lit(0)).cast("long").alias("n_pooled"), "has_pool",
        F.when(F.col("has_pool"), F.lit("pool")).otherwise(F.lit("zeros")).alias("unseen_goes_to"))


def drift_share_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Share of test rows per column whose level training never saw or pooled."""
    rows = read_table(spark, folder, "flow_test").agg(F.count(F.lit(1)).alias("n_test"))
    share = F.when(F.col("n_test") > 0, (F.col("n_unseen") + F.col("n_pooled")) / F.col("n_test"))
    return (unseen_level_report(spark, folder).join(rows)   # one row with the count
            .select("column_name", share.alias("drift_share")))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched quartiles of every numeric predictor, rank error at most 1/10000 of n."""
    train = _clean(spark, folder, "flow_train")
    q = approx_quantiles(train, ROLES.numeric(train.columns), [0.25, 0.5, 0.75], 10000)
    return q.select("column_name", "n", F.col("q0").alias("q25"), F.col("q1").alias("median"),
                    F.col("q2").alias("q75"))


def apply_saved_state(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear state on training flows, save it, read it back and transform test flows."""
    state = fit_on_train(spark, folder)
    path = scratch_path(spark, "linear-state")
    save_state(state, path, "linear", DEFAULT_SEED, state.linear_names())
    return apply_state_from(spark, path, _clean(spark, folder, "flow_test"), [ROLES.id])


def apply_state_from(spark: SparkSession, path: str, df: DataFrame, keep: list[str]) -> DataFrame:
    """Long features of cleaned rows by the saved state of a variant (never refits)."""
    state, meta = load_state(spark, path)
    variant = next(v for v in var.VARIANTS if v.name == meta["variant"])
    names = var.feature_list(variant, state)
    if names != list(meta["feature_names"]):
        raise ValueError(f"{path}: saved feature names do not match the saved state")
    return feat.to_long(var.transform(variant, state, df, keep), keep, names)


# -- the four variants, fitted on the prepared train split ------------------------------------

def stored_splits(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The prepared splits, written by split so that fitting and checking read only theirs."""
    path = scratch_path(spark, "prepared-splits")
    with wide_rows(spark):
        prepared(spark, folder).frame.write.partitionBy("split").parquet(path)
    return var.split_tables(spark.read.parquet(path))


def fit_feature_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the four variants on the prepared train split, save their state,
    transform every split and fail on missing values or differing columns;
    returns each variant's ordered feature names."""
    splits = stored_splits(spark, folder)
    states = var.fit_variants(splits["train"], ROLES)
    return save_variants(spark, states, splits, scratch_path(spark, "feature-variants"), DEFAULT_SEED)


def save_variants(spark: SparkSession, states: dict[str, feat.FittedState], splits: dict[str, DataFrame],
                  out: str, seed: int) -> DataFrame:
    """Write each variant's state, ``feature_lists`` and ``validation`` below ``out``; returns
    the feature lists. Raises when a transformed split has missing values or other columns."""
    listing = []
    for v in var.VARIANTS:
        names = var.feature_list(v, states[v.name])
        save_state(states[v.name], f"{out}/{v.name}", v.name, seed, names)
        listing += [(v.name, i, n) for i, n in enumerate(names)]
    lists = spark.createDataFrame(listing, "variant string, position int, feature string")
    lists.coalesce(1).write.json(f"{out}/feature_lists")
    var.check_splits(states, splits).coalesce(1).write.json(f"{out}/validation")
    failed = spark.read.json(f"{out}/validation").where(~F.col("passed")).collect()
    if failed:
        bad = ", ".join(f"{r['variant']}/{r['split']}" for r in failed)
        raise ValueError(f"transformed splits failed validation: {bad}; see {out}/validation")
    return lists


def validate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant and split: rows, missing values, column agreement and a verdict."""
    splits = stored_splits(spark, folder)
    return var.check_splits(var.fit_variants(splits["train"], ROLES), splits)


def feature_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Width, leak flag, served models and primary flag of each variant; the
    input files' fingerprints are written next to the manifest."""
    train = prepared(spark, folder).frame.where(F.col("split") == "train").drop("split")
    manifest = var.describe_variants(spark, var.fit_variants(train, ROLES, learn="names"), DEFAULT_SEED)
    inputs = [table_path(folder, "flow_train"), table_path(folder, "flow_test")]
    write_manifest(manifest, inputs, scratch_path(spark, "feature-manifest"))
    return manifest


def write_manifest(manifest: DataFrame, inputs: list[str], out: str) -> None:
    """Write ``<out>/manifest`` and the fingerprints of the files it rests on, ``<out>/input_fingerprints``."""
    manifest.coalesce(1).write.json(f"{out}/manifest")
    # the files are read in tasks of their own, only their digests come together
    file_fingerprints(manifest.sparkSession, inputs).repartition(1).write.json(f"{out}/input_fingerprints")
