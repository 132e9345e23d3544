"""Profiles of raw tables: shape, class balance, text columns, missing values,
flag maxima and category levels.

Each profile is a single aggregation pass (many expressions in one ``agg``)
followed by an unpivot of the one-row result, so a table is scanned once
whatever the number of columns.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard.functions.nulls import is_missing
from leakguard.functions.text import is_decimal_text, normalize_category


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns and the column names in table order."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast(
        "array<string>")
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"),
        names.alias("column_names"))


def class_counts(df: DataFrame, target: str, classes: tuple = (0, 1)) -> DataFrame:
    """One row per class in ``classes`` (absent ones included): label, n, share."""
    agg = df.agg(F.count(F.lit(1)).alias("__all"),
                 *[F.count_if(F.col(target) == c).alias(f"__n{i}") for i, c in enumerate(classes)])
    stacked = F.stack(F.lit(len(classes)), *[
        x for i, c in enumerate(classes) for x in (F.lit(c).cast("int"), F.col(f"__n{i}"))])
    return agg.select("__all", stacked.alias("label", "n")).select(
        "label", F.col("n").cast("long").alias("n"),
        F.try_divide(F.col("n"), F.col("__all")).cast("double").alias("share"))


def text_column_audit(df: DataFrame) -> DataFrame:
    """One row per string column: n_values, n_numeric (stripped text that is a
    decimal number) and n_text."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n_values long, n_numeric long, n_text long")
    exprs = []
    for i, c in enumerate(strings):
        exprs += [F.count(c).alias(f"__v{i}"), F.count_if(is_decimal_text(F.col(c))).alias(f"__d{i}")]
    one = df.agg(*exprs)
    stacked = F.stack(F.lit(len(strings)), *[
        x for i, c in enumerate(strings) for x in (F.lit(c), F.col(f"__v{i}"), F.col(f"__d{i}"))])
    return one.select(stacked.alias("column_name", "n_values", "n_numeric")).select(
        "column_name", "n_values", "n_numeric",
        (F.col("n_values") - F.col("n_numeric")).alias("n_text"))


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column with at least one missing value (null, or NaN in a
    floating column): column_name, n_missing and share of all rows."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("__all"), *[
        F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"__m{i}")
        for i, f in enumerate(fields)])
    stacked = F.stack(F.lit(len(fields)), *[
        x for i, f in enumerate(fields) for x in (F.lit(f.name), F.col(f"__m{i}"))])
    return (one.select("__all", stacked.alias("column_name", "n_missing"))
            .where(F.col("n_missing") > 0)
            .select("column_name", F.col("n_missing").cast("long").alias("n_missing"),
                    F.try_divide(F.col("n_missing"), F.col("__all")).cast("double").alias("share")))


def flag_maximum(df: DataFrame, column: str) -> DataFrame:
    """One row: the largest non-null value of a flag and how many rows exceed 1."""
    return df.agg(F.max(column).alias(f"max_{column}"),
                  F.count_if(F.col(column) > 1).alias("n_above_one"))


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long (column_name, level) rows of normalised, non-null category values."""
    stacked = F.stack(F.lit(len(columns)), *[
        x for c in columns for x in (F.lit(c), normalize_category(F.col(c)))])
    return df.select(stacked.alias("column_name", "level")).where(F.col("level").isNotNull())


def level_summary(levels: DataFrame) -> DataFrame:
    """Per column: the number of distinct levels and their sorted list.

    Levels are made distinct first (combining partially), so the list only
    ever holds one entry per distinct level.
    """
    distinct = levels.select("column_name", "level").distinct()
    return distinct.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_levels"),
        F.array_sort(F.collect_list("level")).alias("levels"))


def level_drift(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Levels present on exactly one side: column_name, level, side and n_rows
    on that side."""
    both = (left.withColumn("__l", F.lit(1)).withColumn("__r", F.lit(0))
            .unionByName(right.withColumn("__l", F.lit(0)).withColumn("__r", F.lit(1))))
    counts = both.groupBy("column_name", "level").agg(F.sum("__l").alias("nl"),
                                                      F.sum("__r").alias("nr"))
    return counts.where((F.col("nl") == 0) | (F.col("nr") == 0)).select(
        "column_name", "level",
        F.when(F.col("nr") == 0, F.lit(f"{left_name}_only")).otherwise(F.lit(f"{right_name}_only"))
        .alias("side"),
        F.greatest("nl", "nr").cast("long").alias("n_rows"))
