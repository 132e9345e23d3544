"""Leakage probes: how well a single column predicts the label on its own.

A column that nearly separates the classes by one threshold (time-to-live
values in the flow data) encodes how the data was collected rather than a real
signal. These probes measure that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakguard.functions.nulls import is_floating
from leakguard.operators.running import descending_running_sums
from leakguard.session import materialize


def at_least(df: DataFrame, column: str, threshold) -> Column:
    """1 when the value reaches the threshold, 0 otherwise; missing predicts 0."""
    c = F.col(column)
    present = c.isNotNull()
    if is_floating(df.schema[column].dataType):
        present = present & ~F.isnan(c)
    return F.when(present & (c >= F.lit(threshold)), 1).otherwise(0)


def threshold_rule(df: DataFrame, column: str, threshold, id_col: str, target: str) -> DataFrame:
    """id, label and the prediction of the rule ``column >= threshold``."""
    return df.select(id_col, target, at_least(df, column, threshold).cast("int").alias("prediction"))


def threshold_sweep(df: DataFrame, column: str, thresholds: list, target: str) -> DataFrame:
    """One row per threshold: position, threshold, n_correct and accuracy over
    all rows (missing values predict 0 and stay in the count). One scan."""
    one = df.agg(F.count(F.lit(1)).alias("__all"), *[
        F.count_if(at_least(df, column, t) == F.col(target)).alias(f"__c{i}")
        for i, t in enumerate(thresholds)])
    stacked = F.stack(F.lit(len(thresholds)), *[
        x for i, t in enumerate(thresholds)
        for x in (F.lit(i).cast("int"), F.lit(t).cast("long"), F.col(f"__c{i}"))])
    return one.select("__all", stacked.alias("position", "threshold", "n_correct")).select(
        "position", "threshold", F.col("n_correct").cast("long").alias("n_correct"),
        F.try_divide(F.col("n_correct"), F.col("__all")).cast("double").alias("accuracy"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The most accurate row of a sweep, the smaller position winning a tie;
    no row when every accuracy is 0."""
    return (sweep.where(F.col("accuracy") > 0)
            .orderBy(F.desc("accuracy"), F.asc("position")).limit(1)
            .select("threshold", "accuracy"))


def class_histogram(df: DataFrame, column: str, target: str, bins: int = 60) -> DataFrame:
    """Equal-width bins of ``column`` per class, each class with its own range.

    The range is the class's minimum to maximum (widened by 0.5 each way when
    they are equal); the maximum falls in the last bin; empty bins report 0.
    Per-class ranges are one row per class, so they are broadcast to the rows.
    """
    values = df.select(F.col(target).alias("label"), F.col(column).cast("double").alias("v"))
    values = values.where(F.col("v").isNotNull() & ~F.isnan("v"))
    ranges = values.groupBy("label").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    ranges = ranges.select(
        "label", "mx",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    joined = values.join(F.broadcast(ranges), "label")
    raw = F.floor((F.col("v") - F.col("lo")) / F.col("w"))
    b = (F.when(F.col("v") < F.col("lo") + raw * F.col("w"), raw - 1)
         .when(F.col("v") >= F.col("lo") + (raw + 1) * F.col("w"), raw + 1)
         .otherwise(raw))
    b = F.when(F.col("v") >= F.col("mx"), F.lit(bins - 1)).otherwise(b)
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = joined.groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))

    grid = ranges.select("label", "lo", "w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["label", "bin"], "left")
            .select(F.col("label").cast("int").alias("label"), "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def top_values_by_class(df: DataFrame, column: str, target: str, k: int = 4) -> DataFrame:
    """The ``k`` most frequent non-null values per class, count descending then
    value ascending. The per-class limit is applied before the final shuffle."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(target).alias("label"), F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(F.col("label").cast("int").alias("label"), "rank", "value", "n"))


def best_single_thresholds(df: DataFrame, columns: list[str], target: str,
                           buckets: int | None = None) -> DataFrame:
    """For each column, the threshold among its distinct values whose rule
    ``value >= t`` predicts the label best (ties: the smallest threshold).

    Correct predictions at t are the positives at or above t plus the
    negatives below t (missing values predict 0). Rows are reduced to
    (column, value) -> (positives, negatives) with partial aggregation and
    dealt by range, so the running sums over descending values only ever sort
    one range in a task; the best candidate per column is a max aggregate.
    There are ``buckets`` ranges, by default as many as shuffle partitions.
    """
    vals = df.select(F.col(target).alias("y"), *[
        F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns])
    stacked = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
    reduced = (vals.select("y", stacked.alias("column_name", "value")).groupBy("column_name", "value")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("y") == 1).alias("pos"),
                    F.count_if(F.col("y") == 0).alias("neg")))
    order = ["column_name", "value"]
    ranges = reduced.repartitionByRange(buckets, *order) if buckets else reduced.repartitionByRange(*order)
    # The reduced table feeds the totals, the range offsets and the running
    # sums; it is checkpointed so the scan and the reduction run once.
    per_value = materialize(ranges.withColumn("bucket", F.spark_partition_id()))
    totals = per_value.groupBy("column_name").agg(F.sum("rows").alias("n_all"),
                                                  F.sum("neg").alias("neg_all"))
    candidates = per_value.where(F.col("value").isNotNull())
    running = descending_running_sums(candidates, ["column_name"], "bucket", "value",
                                      ["pos", "neg"])
    scored = running.join(totals, "column_name").select(
        "column_name", "value", "n_all",
        (F.col("pos_from") + F.col("neg_all") - F.col("neg_from")).alias("correct"))
    best = scored.groupBy("column_name", "n_all").agg(
        F.max(F.struct(F.col("correct"), (-F.col("value")).alias("neg_value"))).alias("b"))
    return best.select("column_name", (-F.col("b.neg_value")).alias("best_threshold"),
                       F.try_divide(F.col("b.correct"), F.col("n_all")).cast("double")
                       .alias("accuracy"))
