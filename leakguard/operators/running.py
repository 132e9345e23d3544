"""Running sums in value order without putting a whole group in one task.

A running sum over a group's distinct values, in descending order, would
need one window partition per group. Here every row also carries a bucket
that is non-decreasing in the value (quantile or fixed-width buckets); bucket
totals give each bucket's offset from a small per-bucket table, and the window
only spans one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def descending_running_sums(df: DataFrame, groups: list[str], bucket: str, value: str,
                            metrics: list[str]) -> DataFrame:
    """``df`` plus ``<m>_from`` for each metric: the sum of that metric over
    all rows of the group whose value is at least this row's value (rows must
    be distinct per group and value; buckets non-decreasing in value)."""
    totals = df.groupBy(*groups, bucket).agg(*[F.sum(m).alias(f"__t_{m}") for m in metrics])
    above = Window.partitionBy(*groups).orderBy(F.desc(bucket)).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, bucket, *[
        F.coalesce(F.sum(f"__t_{m}").over(above), F.lit(0)).alias(f"__o_{m}") for m in metrics])
    # One row per group and bucket: adaptive execution broadcasts it when its
    # measured size is small and shuffles it otherwise.
    joined = df.join(offsets, [*groups, bucket])
    within = Window.partitionBy(*groups, bucket).orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.select(*df.columns, *[
        (F.sum(m).over(within) + F.col(f"__o_{m}")).alias(f"{m}_from") for m in metrics])


def fixed_width_bucket(c, lo: float, hi: float, buckets: int):
    """Bucket of ``c`` among ``buckets`` equal slices of [lo, hi], clamped at the ends."""
    b = F.floor((c - F.lit(lo)) / F.lit((hi - lo) / buckets))
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("int")
