"""Constant cleaning rules.

Nothing here is learned from data, so train, validation and test get the same
treatment. Every rule is a column expression and the whole cleaning is one
projection that runs inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard.functions.nulls import nan_to_null
from leakguard.functions.text import normalize_category, parse_decimal
from leakguard.roles import Roles

MISSING_LEVEL = "__missing__"


def coerce_numeric(c: Column) -> Column:
    """Text to double: a stripped decimal number becomes its value, junk becomes null."""
    return parse_decimal(c.cast("string"))


def fill_zero(c: Column, data_type: T.DataType) -> Column:
    """Missing becomes 0, keeping the column type."""
    return F.coalesce(c, F.lit(0).cast(data_type))


def clamp_flag(c: Column) -> Column:
    """Null becomes 0, values above 1 become 1, others stay; truncated to int."""
    return (F.when(c.isNull(), F.lit(0))
            .when(c > 1, F.lit(1))
            .otherwise(c)
            .cast("int"))


def cleaned_column(name: str, data_type: T.DataType, roles: Roles) -> Column:
    """The cleaned expression of one column, applying the rules in order:
    coerce to number, NaN to null, fill zero, clamp, normalise text."""
    c = F.col(name)
    out_type = data_type
    if name in roles.coerce_numeric:
        c = coerce_numeric(c)
        out_type = T.DoubleType()
    c = nan_to_null(c, out_type)
    if name in roles.zero_fill and name not in roles.clamp_to_one:
        c = fill_zero(c, out_type)
    if name in roles.clamp_to_one:
        c = clamp_flag(c)
    if name in roles.categorical:
        c = normalize_category(c)
    return c.alias(name)


def clean_table(df: DataFrame, roles: Roles) -> DataFrame:
    """Apply every constant rule in one projection; columns without a rule pass
    through (NaN in floating columns becomes null). Absent role columns are skipped
    and no row is dropped."""
    return df.select(*[cleaned_column(f.name, f.dataType, roles) for f in df.schema.fields])


def fill_missing_level(c: Column) -> Column:
    """Missing category becomes the explicit level ``__missing__``."""
    return F.coalesce(c, F.lit(MISSING_LEVEL))
