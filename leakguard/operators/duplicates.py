"""Duplicate rows: keep-first de-duplication, distinct keys and duplicate profiles.

All of these group on wide keys. Spark's hash aggregate combines partially on
the map side, so a key that holds a third of all rows is reduced to one row
per partition before the shuffle; no task ever receives the whole hot group.
Grouping treats null as equal to null (and NaN as equal to NaN), which is the
required key semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dedup_keep_first(df: DataFrame, key: list[str], id_col: str,
                     count_col: str | None = "n_copies") -> DataFrame:
    """One row per group of rows equal on ``key``: the key values, the smallest
    id of the group and, if ``count_col`` is given, the group size.

    The kept row is fully described by its key and its id, so no join back to
    the input is needed.
    """
    aggs = [F.min(id_col).alias(id_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*key).agg(*aggs)
    cols = [id_col, *key] + ([count_col] if count_col else [])
    return out.select(*cols)


def distinct_keys(df: DataFrame, key: list[str], count_col: str = "n_rows") -> DataFrame:
    """Distinct key tuples with the number of rows carrying each."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_profile(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: n_rows, n_surplus (rows beyond the first of each key) and share."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("long").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("n_surplus"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_surplus", F.lit(0)).alias("n_surplus"),
        F.try_divide(F.col("n_surplus"), F.col("n_rows")).alias("share"),
    )


def approx_duplicate_profile(df: DataFrame, key: list[str], rsd: float = 0.01) -> DataFrame:
    """One row: exact n_rows, approximate distinct tuples (HyperLogLog++) and surplus.

    The sketch hashes each value together with a null flag, so tuples such as
    (1, null) and (null, 1) hash differently. No shuffle of full rows happens:
    each task folds its rows into a fixed-size sketch.
    """
    parts = []
    for c in key:
        parts.extend([F.col(c), F.col(c).isNull()])
    tuple_hash = F.xxhash64(*parts)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(tuple_hash, rsd).cast("long").alias("approx_distinct"),
    ).select("n_rows", "approx_distinct",
             (F.col("n_rows") - F.col("approx_distinct")).alias("approx_surplus"))


def top_duplicate_patterns(df: DataFrame, key: list[str], id_col: str, k: int,
                           report_cols: list[str]) -> DataFrame:
    """The ``k`` largest groups of equal rows: rank, n_rows, first_id and the
    chosen key columns. Ties go to the smaller first id.

    The grouping combines partially, and the top-k runs as a bounded
    take-ordered on the aggregate, so only ``k`` rows per task are kept.
    """
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.min(id_col).alias("first_id"))
    top = groups.orderBy(F.desc("n_rows"), F.asc("first_id")).limit(k)
    order = Window.orderBy(F.desc("n_rows"), F.asc("first_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "n_rows",
                      "first_id", *report_cols)
