"""Missing-value expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, _FLOATING)


def nan_to_null(c: Column, data_type: T.DataType) -> Column:
    """NaN becomes null for floating columns; other types pass through."""
    if is_floating(data_type):
        return F.nanvl(c, F.lit(None).cast(data_type))
    return c


def is_missing(c: Column, data_type: T.DataType) -> Column:
    """Null, or NaN in a floating column. Blank text is not missing."""
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str],
                    right_columns: list[str] | None = None) -> Column:
    """Equality on every column where null equals null; still planned as an equi-join."""
    right_columns = right_columns or columns
    parts = [left[a].eqNullSafe(right[b]) for a, b in zip(columns, right_columns)]
    return reduce(lambda x, y: x & y, parts)
