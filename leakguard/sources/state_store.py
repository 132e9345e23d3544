"""Saving and loading fitted preprocessing state as tables.

A saved state is a folder of three Parquet tables:

* ``numeric_state``: column, position, median, q25, q75, scale
* ``vocabulary``: column_name, level, n, ordinal, kept
* ``meta``: format_version, spark_version, variant, include_leak, seed,
  categorical, feature_names

Loading refuses a folder whose ``format_version`` differs from the version
this library writes, so state is never applied under rules it was not fitted
with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from leakguard.operators.features import FittedState, NumericParams, summarize_vocabulary

FORMAT_VERSION = 1

_NUMERIC_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("median", T.DoubleType(), False),
    T.StructField("q25", T.DoubleType(), False),
    T.StructField("q75", T.DoubleType(), False),
    T.StructField("scale", T.DoubleType(), False),
])

_META_SCHEMA = T.StructType([
    T.StructField("format_version", T.IntegerType(), False),
    T.StructField("spark_version", T.StringType(), False),
    T.StructField("variant", T.StringType(), False),
    T.StructField("include_leak", T.BooleanType(), False),
    T.StructField("seed", T.IntegerType(), True),
    T.StructField("categorical", T.ArrayType(T.StringType()), False),
    T.StructField("leak_columns", T.ArrayType(T.StringType()), False),
    T.StructField("feature_names", T.ArrayType(T.StringType()), False),
])


class StateVersionError(RuntimeError):
    """Saved state was written with another format version."""


def save_state(state: FittedState, path: str, variant: str, seed: int | None,
               feature_names: list[str]) -> None:
    """Write the state tables below ``path``, which must not exist yet."""
    spark = state.vocabulary.sparkSession
    numeric = [(p.column, i, p.median, p.q25, p.q75, p.scale) for i, p in enumerate(state.numeric)]
    spark.createDataFrame(numeric, _NUMERIC_SCHEMA).coalesce(1).write.parquet(
        f"{path}/numeric_state")
    state.vocabulary.write.parquet(f"{path}/vocabulary")
    meta = [(FORMAT_VERSION, spark.version, variant, state.include_leak, seed,
             list(state.categorical), list(state.leak_columns), list(feature_names))]
    spark.createDataFrame(meta, _META_SCHEMA).coalesce(1).write.parquet(
        f"{path}/meta")


def load_state(spark: SparkSession, path: str,
               expected_version: int = FORMAT_VERSION) -> tuple[FittedState, dict]:
    """Read state saved by :func:`save_state`; raise on another format version."""
    meta_rows = spark.read.parquet(f"{path}/meta").collect()
    if len(meta_rows) != 1:
        raise StateVersionError(f"{path}: expected one meta row, found {len(meta_rows)}")
    meta = meta_rows[0].asDict()
    if meta["format_version"] != expected_version:
        raise StateVersionError(
            f"{path}: state format {meta['format_version']} cannot be used by a reader of "
            f"format {expected_version}; refit it")
    numeric_rows = spark.read.parquet(f"{path}/numeric_state").orderBy("position").collect()
    numeric = [NumericParams(r["column"], r["median"], r["q25"], r["q75"]) for r in numeric_rows]
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    categorical = list(meta["categorical"])
    kept, pooled = summarize_vocabulary(vocabulary, categorical)
    state = FittedState(numeric, categorical, vocabulary, kept, pooled,
                        meta["include_leak"], tuple(meta["leak_columns"]))
    return state, meta
