"""Jobs that profile the raw flow tables before anything is cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import profile as prof
from leakguard.operators.duplicates import (approx_duplicate_profile as approx_dup_op,
                                            duplicate_profile as dup_op,
                                            top_duplicate_patterns)
from leakguard.operators.twins import overlap_counts
from leakguard.roles import FLOW_ROLES
from leakguard.sources.tables import read_table

ROLES = FLOW_ROLES


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"train": read_table(spark, folder, "flow_train"),
            "test": read_table(spark, folder, "flow_test")}


def _per_origin(frames: dict[str, DataFrame], fn) -> DataFrame:
    parts = [fn(df).select(F.lit(origin).alias("origin"), "*") for origin, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of each raw table."""
    return _per_origin(_raw(spark, folder), prof.table_shape)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of labels 0 and 1 in each raw table."""
    return _per_origin(_raw(spark, folder), lambda df: prof.class_counts(df, ROLES.target))


def class_balance_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Class shares of raw train and test side by side."""
    long = class_balance(spark, folder)
    return (long.groupBy("label").pivot("origin", ["train", "test"]).agg(F.first("share"))
            .select("label", F.coalesce("train", F.lit(0.0)).alias("train_share"),
                    F.coalesce("test", F.lit(0.0)).alias("test_share")))


def text_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """String columns of each raw table and how many of their values read as numbers."""
    return _per_origin(_raw(spark, folder), prof.text_column_audit)


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value count and share per column of each raw table, for columns with any."""
    return _per_origin(_raw(spark, folder), prof.missing_profile)


def preclean_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest raw FTP login flag and rows above 1, before clamping."""
    return _per_origin(_raw(spark, folder), lambda df: prof.flag_maximum(df, "is_ftp_login")
                       .select(F.col("max_is_ftp_login").cast("int").alias("max_is_ftp_login"),
                               "n_above_one"))


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies in each raw table, ignoring the row counter."""
    return _per_origin(_raw(spark, folder),
                       lambda df: dup_op(df, ROLES.dedup_key(df.columns)))


def approx_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct rows and surplus copies per raw table, without a shuffle of rows."""
    return _per_origin(_raw(spark, folder),
                       lambda df: approx_dup_op(df, ROLES.dedup_key(df.columns)))


def duplicate_patterns_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most repeated raw training rows."""
    train = read_table(spark, folder, "flow_train")
    return top_duplicate_patterns(train, ROLES.dedup_key(train.columns), ROLES.id, 20,
                                  ["label", "proto", "service", "state", "sttl"])


def split_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Raw train rows equal to some raw test row on every column but id."""
    raw = _raw(spark, folder)
    key = ROLES.dedup_key(raw["train"].columns)
    return overlap_counts(raw["train"], raw["test"], key)


def _levels(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    cats = list(ROLES.categorical)
    return {origin: prof.category_levels(df, cats) for origin, df in _raw(spark, folder).items()}


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised levels of proto, service and state per raw table, sorted, with their number."""
    return _per_origin(_levels(spark, folder), prof.level_summary)


def category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Category levels seen only in train or only in test, with their row counts."""
    levels = _levels(spark, folder)
    return prof.level_drift(levels["train"], levels["test"], "train", "test")
