"""Train/validation splits that keep groups of equal rows on one side."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakguard.functions.hashing import seeded_hex
from leakguard.functions.nulls import null_safe_equal
from leakguard.session import materialize


def _chosen(groups: DataFrame, wanted: float, seed: int, bucket_digits: int) -> DataFrame:
    """Groups in the order of a seeded hash, as many as hold ``wanted`` rows or less by under one group.

    Only the hash bucket in which the sum passes ``wanted`` is put in order, as the others are
    wholly in or out.
    """
    keyed = groups.withColumn("__hash", seeded_hex(seed, F.col("group_id"))).withColumn(
        "__bucket", F.substring("__hash", 1, bucket_digits))
    upto = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = keyed.groupBy("__bucket").agg(F.sum("size").alias("size"))   # at most 16 ** bucket_digits rows
    edge = (sizes.withColumn("upto", F.sum("size").over(upto)).where(F.col("upto") > wanted)
            .orderBy("__bucket").limit(1).collect())
    if not edge:
        return groups.select("group_id")
    inside = Window.orderBy("__hash", "group_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = wanted - (edge[0]["upto"] - edge[0]["size"])
    some = keyed.where(F.col("__bucket") == edge[0]["__bucket"]).withColumn("upto", F.sum("size").over(inside))
    return keyed.where(F.col("__bucket") < edge[0]["__bucket"]).select("group_id").union(
        some.where(F.col("upto") <= left).select("group_id"))


def assign_grouped_split(df: DataFrame, id_col: str, label_col: str, group_by: list[str], seed: int, fraction: float,
                         bucket_digits: int = 4) -> DataFrame:
    """``df`` with ``group_id`` (the smallest id among rows equal on ``group_by``, null equal to null) and
    ``split``, 'val' or 'train', the same for all rows of a group.

    Groups of one label fill its share of validation rows to within one group. Groups of several
    labels are dealt first, and those of one label make up for what they take. The result depends on
    the rows and the seed alone, not on how they are stored.
    """
    labels = sorted(r[0] for r in df.select(label_col).distinct().collect())
    if not labels:
        return df.withColumn("group_id", F.col(id_col)).withColumn("split", F.lit("train"))
    counts = [F.count_if(F.col(label_col) == label).alias(f"__n{i}") for i, label in enumerate(labels)]
    groups = materialize(df.groupBy(*group_by).agg(F.min(id_col).alias("group_id"), F.count("*").alias("size"), *counts))
    own = [F.col(f"__n{i}") == F.col("size") for i in range(len(labels))]
    mixed = groups.where(~reduce(or_, own, F.lit(False)))
    sums = groups.agg(*[F.sum(f"__n{i}").alias(f"__n{i}") for i in range(len(labels))]).first()
    mixed_val = _chosen(mixed, fraction * (mixed.agg(F.sum("size")).first()[0] or 0), seed, bucket_digits)
    taken = mixed.join(mixed_val, "group_id").agg(*[F.sum(f"__n{i}") for i in range(len(labels))]).first()
    val = mixed_val
    for i, n in enumerate(sums):
        val = val.union(_chosen(groups.where(own[i]), fraction * n - (taken[i] or 0), seed, bucket_digits))

    sides = groups.join(val.withColumn("split", F.lit("val")), "group_id", "left").select(
        *[F.col(f"`{c}`").alias(f"{c}__r") for c in group_by], "group_id", F.coalesce("split", F.lit("train")).alias("split"))
    return df.join(sides, null_safe_equal(df, sides, group_by, [f"{c}__r" for c in group_by])).select(
        *df.columns, "group_id", "split")
