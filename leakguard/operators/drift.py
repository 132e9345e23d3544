"""How far apart the distributions of a column in two tables lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.operators.quantiles import numeric_values
from leakguard.operators.running import descending_running_sums
from leakguard.session import materialize


def largest_gaps(left: DataFrame, right: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Per column: column_name, n_left and n_right (values that are neither null nor NaN) and max_gap,
    the largest difference between the shares of both tables' values that are at most x, over all x.

    Rows are first reduced to one per distinct value with its count in each table, so a value that
    fills a third of a table costs one row per task. These are dealt by range (``buckets`` of them, by
    default as many as shuffle partitions), and running sums from the largest value down give both
    shares at every step; no task sorts a whole column. A column without values on one side has no gap.
    """
    sides = numeric_values(left, columns).withColumn("__left", F.lit(1)).unionByName(
        numeric_values(right, columns).withColumn("__left", F.lit(0)))
    stacked = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(f"`{c}`"))])
    steps = (sides.select("__left", stacked.alias("column_name", "value")).where("value is not null")
             .groupBy("column_name", "value")
             .agg(F.sum("__left").alias("n_left"), F.sum(1 - F.col("__left")).alias("n_right")))
    order = ["column_name", "value"]
    dealt = steps.repartitionByRange(buckets, *order) if buckets else steps.repartitionByRange(*order)
    steps = materialize(dealt.withColumn("bucket", F.spark_partition_id()))
    totals = steps.groupBy("column_name").agg(F.sum("n_left").alias("all_left"), F.sum("n_right").alias("all_right"))
    shares = descending_running_sums(steps, ["column_name"], "bucket", "value", ["n_left", "n_right"]).join(totals, "column_name")
    gap = F.abs(F.try_divide("n_left_from", "all_left") - F.try_divide("n_right_from", "all_right"))
    found = shares.groupBy("column_name").agg(F.first("all_left").alias("n_left"), F.first("all_right").alias("n_right"),
                                              F.max(gap).alias("max_gap"))
    names = left.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n_left", F.lit(0)).cast("long").alias("n_left"),
        F.coalesce("n_right", F.lit(0)).cast("long").alias("n_right"), "max_gap")
