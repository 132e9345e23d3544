"""One report with the evidence behind every cleaning and leakage decision."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.plans import leakage, profiling
from leakguard.roles import FLOW_ROLES
from leakguard.session import scratch_path


def _section(name: str, df: DataFrame, item: Column, value: str, origin: Column | None = None) -> DataFrame:
    return df.select(F.lit(name).alias("section"), (F.col("origin") if origin is None else origin).alias("origin"),
                     item.cast("string").alias("item"), F.col(value).cast("double").alias("value"))


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, balance, text, gaps, copies, levels, drift and leakage of the raw flow tables, one number a row."""
    out = scratch_path(spark, "profile")
    write_profile(spark, folder, out)
    return spark.read.parquet(f"{out}/report")


def write_profile(spark: SparkSession, folder: str, out: str) -> None:
    """Write ``<out>/report`` (section, origin, item, value) and ``<out>/class_histogram``."""
    shape = profiling.table_shape(spark, folder)
    column = F.col("column_name")
    names = spark.createDataFrame([(c, o) for c in FLOW_ROLES.categorical for o in ("train", "test")],
                                  "column_name string, origin string")
    drift = profiling.category_drift(spark, folder).groupBy("column_name", F.regexp_replace("side", "_only$", "").alias("origin")).agg(
        F.count("*").alias("n"))
    train = F.lit("train")
    sections = [
        _section("shape", shape, F.lit("n_rows"), "n_rows"),
        _section("shape", shape, F.lit("n_columns"), "n_columns"),
        _section("balance", profiling.class_balance(spark, folder), F.col("label"), "n"),
        _section("text", profiling.text_column_audit(spark, folder), column, "n_text"),
        _section("missing", profiling.missing_profile(spark, folder), column, "n_missing"),
        _section("duplicates", profiling.duplicate_profile(spark, folder), F.lit("n_surplus"), "n_surplus"),
        _section("levels", profiling.category_levels(spark, folder), column, "n_levels"),
        _section("only_here", names.join(drift, ["column_name", "origin"], "left").fillna(0, ["n"]), column, "n"),
        _section("overlap", profiling.split_overlap(spark, folder), F.lit("n_overlap"), "n_overlap", train),
        _section("top_values", leakage.top_values_by_class(spark, folder), F.concat_ws(":", "label", "value"), "n", train),
        _section("threshold", leakage.threshold_sweep(spark, folder), F.col("threshold"), "accuracy", train),
    ]
    reduce(DataFrame.unionByName, sections).write.parquet(f"{out}/report")
    leakage.class_histogram(spark, folder).write.parquet(f"{out}/class_histogram")
