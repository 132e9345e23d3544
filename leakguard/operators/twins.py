"""Rows shared between training and hold-out tables.

A training row that equals a hold-out row on its predictors lets a model
memorise a flow it is later scored on. These operators find and remove such
twins. Keys compare null equal to null; the joins stay equi-joins, so Spark
can broadcast a small side (after measuring it at run time) or shuffle both
sides, splitting skewed partitions adaptively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.functions.nulls import null_safe_equal


def _suffixed(df: DataFrame, columns: list[str], suffix: str) -> tuple[DataFrame, list[str]]:
    names = [f"{c}{suffix}" for c in columns]
    return df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)],
                     *[c for c in df.columns if c not in columns]), names


def remove_twins(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``key`` equals no row of ``right`` (null equals null).

    ``right`` is reduced to its distinct keys first, which combines partially
    and so shrinks a repetitive hold-out before the join.
    """
    return without_keys(left, right.select(*key).distinct(), key)


def without_keys(left: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``key`` is none of the distinct ``keys`` (null equals null)."""
    keys, names = _suffixed(keys, key, "__r")
    return left.join(keys, null_safe_equal(left, keys, key, names), "left_anti")


def keep_twins(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``key`` equals some row of ``right``."""
    keys = right.select(*key).distinct()
    keys, names = _suffixed(keys, key, "__r")
    return left.join(keys, null_safe_equal(left, keys, key, names), "left_semi")


def overlap_counts(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """One row: n_overlap, the left rows (each copy counted) whose key occurs in
    ``right``, and n_distinct, the distinct overlapping keys.

    The left side is collapsed to (key, count) before the join, so a hot key
    costs one row in the join however many copies it has.
    """
    counted = left.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    shared = keep_twins(counted, right, key)
    return shared.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_overlap"),
                      F.count(F.lit(1)).alias("n_distinct"))


def twin_label_pairs(left: DataFrame, right: DataFrame, key: list[str], label: str) -> DataFrame:
    """For twins of ``right`` rows: (left_label, right_label, n_left_rows), one
    row per label pair; a left row matching right rows of two labels counts twice.

    Both sides are pre-aggregated to (key, label) so the join is between
    distinct keys only.
    """
    lcounts = left.groupBy(*key, label).agg(F.count(F.lit(1)).alias("__n"))
    rlabels = right.select(*key, F.col(label).alias("__right_label")).distinct()
    rlabels, names = _suffixed(rlabels, key, "__r")
    joined = lcounts.join(rlabels, null_safe_equal(lcounts, rlabels, key, names), "inner")
    return (joined.groupBy(F.col(label).alias("train_label"),
                           F.col("__right_label").alias("test_label"))
            .agg(F.sum("__n").cast("long").alias("n_train_rows")))


def twin_group_pairs(left: DataFrame, right: DataFrame, key: list[str],
                     groups: dict[str, tuple[str, str]]) -> DataFrame:
    """Left rows that have twins in ``right``, counted by the groups on both sides.

    ``groups`` maps a column of both tables to its two output names. A left row whose twins lie in
    several groups counts once in each; null is a group. Both sides are reduced to distinct keys
    and groups before the join.
    """
    columns = list(groups)
    counted = left.groupBy(*key, *columns).agg(F.count(F.lit(1)).alias("__n"))
    others = right.select(*key, *[F.col(c).alias(groups[c][1]) for c in columns]).distinct()
    others, names = _suffixed(others, key, "__r")
    joined = counted.join(others, null_safe_equal(counted, others, key, names), "inner")
    return (joined.groupBy(*[F.col(c).alias(groups[c][0]) for c in columns], *[groups[c][1] for c in columns])
            .agg(F.sum("__n").cast("long").alias("n_train_rows")))
