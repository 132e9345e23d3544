"""Small report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    The frames are stacked with missing columns as null and collapsed by
    taking each column's non-null value; no join is involved.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
