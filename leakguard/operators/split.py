"""Exact, repeatable stratified splitting.

Validation takes ``ceil(fraction * n)`` rows, shared among the labels by the
largest-remainder rule (ties to the smaller label). Within a label rows are
ordered by a seeded MD5 of their id, then by id, and the first ``quota`` rows
go to validation.

The order is never materialised as a global sort. Rows are bucketed by the
first hex digits of their hash, which respects the order; counting rows per
(label, bucket) finds, for each label, the one bucket where the quota is
crossed. Rows in earlier buckets are validation, rows in later buckets are
training, and only the rows of the boundary bucket are ranked. The result is
identical to ranking every row, at the cost of one scan, a small aggregate and
one bucket's sort per label.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakguard.functions.hashing import seeded_hex

_HASH = "__split_hash"
_BUCKET = "__split_bucket"


def class_quotas(counts: dict, fraction: float) -> dict:
    """Validation rows per label: ``ceil(fraction * n)`` in total, each label
    getting the whole part of its exact share and the leftover places going to
    the largest fractional parts, ties to the smaller label."""
    for label, n in counts.items():
        if n < 2:
            raise ValueError(f"label {label!r} has {n} row(s); a stratified split needs at least 2")
    n = sum(counts.values())
    if n == 0:
        return {}
    frac = Fraction(str(fraction))
    n_val = math.ceil(frac * n)
    quotas = {label: (n_val * k) // n for label, k in counts.items()}
    remainders = {label: (n_val * k) % n for label, k in counts.items()}
    left = n_val - sum(quotas.values())
    for label in sorted(counts, key=lambda c: (-remainders[c], c))[:left]:
        quotas[label] += 1
    return quotas


def _label_is(label_col: str, value) -> Column:
    return F.col(label_col).isNull() if value is None else (F.col(label_col) == F.lit(value))


def assign_stratified_split(df: DataFrame, id_col: str, label_col: str, seed: int,
                            fraction: float, split_col: str = "split",
                            val_name: str = "val", train_name: str = "train",
                            bucket_digits: int = 4) -> DataFrame:
    """Add ``split_col`` ('val' or 'train') to every row of ``df``.

    ``df`` is scanned twice (counts, then assignment), so pass a materialised
    input. ``bucket_digits`` sets the number of hash buckets (16 ** digits);
    the boundary bucket of a label holds about n / 16 ** digits of its rows.
    """
    keyed = df.withColumn(_HASH, seeded_hex(seed, F.col(id_col))).withColumn(
        _BUCKET, F.conv(F.substring(F.col(_HASH), 1, bucket_digits), 16, 10).cast("long"))

    counts = keyed.groupBy(label_col, _BUCKET).agg(F.count(F.lit(1)).alias("n")).cache()
    try:
        totals = {r[0]: r[1] for r in counts.groupBy(label_col).agg(F.sum("n")).collect()}
        quotas = class_quotas(totals, fraction)
        by_bucket = Window.partitionBy(label_col).orderBy(_BUCKET)
        cum = counts.withColumn("cum", F.sum("n").over(
            by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        quota_expr = F.lit(0).cast("long")
        for label, q in quotas.items():
            quota_expr = F.when(_label_is(label_col, label), F.lit(q)).otherwise(quota_expr)
        boundary_rows = (cum.withColumn("quota", quota_expr)
                         .where((F.col("cum") - F.col("n") < F.col("quota"))
                                & (F.col("cum") >= F.col("quota")))
                         .select(label_col, _BUCKET, (F.col("quota") - F.col("cum")
                                                      + F.col("n")).alias("need"))
                         .collect())
    finally:
        counts.unpersist()
    boundaries = {r[0]: (r[1], r[2]) for r in boundary_rows}

    # Position of each row's bucket relative to its label's boundary bucket:
    # -1 before (validation), 0 the boundary, 1 after (training).
    side = F.lit(1)
    for label, (bucket, _) in boundaries.items():
        side = F.when(_label_is(label_col, label),
                      F.when(F.col(_BUCKET) < bucket, -1)
                      .when(F.col(_BUCKET) == bucket, 0).otherwise(1)).otherwise(side)
    need = F.lit(0).cast("long")
    for label, (_, k) in boundaries.items():
        need = F.when(_label_is(label_col, label), F.lit(k)).otherwise(need)

    sided = keyed.withColumn("__side", side)
    clear = sided.where(F.col("__side") != 0).withColumn(
        split_col, F.when(F.col("__side") < 0, val_name).otherwise(train_name))
    rank_order = Window.partitionBy(label_col).orderBy(_HASH, id_col)
    edge = sided.where(F.col("__side") == 0).withColumn(
        split_col, F.when(F.row_number().over(rank_order) <= need, val_name)
        .otherwise(train_name))
    return clear.unionByName(edge).drop(_HASH, _BUCKET, "__side")
