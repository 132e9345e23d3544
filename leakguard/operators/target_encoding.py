"""Categories as the mean label of their rows, without a row's own label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.hashing import seeded_hex
from leakguard.operators.clean import fill_missing_level
from leakguard.session import materialize

FOLDS = 5


def fold_of(id_col: str, seed: int, folds: int = FOLDS) -> Column:
    """The fold of a training row, from a seeded hash of its id."""
    digits = F.substring(seeded_hex(seed, F.col(id_col), "fold"), 1, 8)
    return (F.conv(digits, 16, 10).cast("long") % folds).cast("int")


def level_sums(train: DataFrame, id_col: str, label: str, columns: list[str], seed: int, folds: int = FOLDS) -> DataFrame:
    """What an encoding is made of: rows and label sum per column_name, level and fold.

    The level is null in the rows that hold the sums of a whole fold, with an empty column_name.
    """
    levels = F.array(F.struct(F.lit("").alias("column_name"), F.lit(None).cast("string").alias("level")), *[
        F.struct(F.lit(c).alias("column_name"), fill_missing_level(F.col(c)).alias("level")) for c in columns])
    long = train.select(fold_of(id_col, seed, folds).alias("fold"), F.col(label).alias("y"), F.inline(levels))
    return long.groupBy("column_name", "level", "fold").agg(F.count("*").alias("n"), F.sum("y").alias("y"))


def encode_targets(df: DataFrame, sums: DataFrame, keep: list[str], columns: list[str], fold: Column) -> DataFrame:
    """``keep``, column_name and value for each row and column: the mean label of the training rows with its level.

    ``fold`` is the row's own fold, which does not count, or null for a row outside training. A level
    that no counting row has gets the mean of all counting rows; without any, the value is null.
    """
    keys = ["column_name", "level"]
    own = sums.where("column_name != ''").select(*keys, "fold", F.col("n").alias("n_own"), F.col("y").alias("y_own"))
    every = own.groupBy(*keys).agg(F.sum("n_own").alias("n"), F.sum("y_own").alias("y"))
    totals = {r["fold"]: (r["n"], r["y"]) for r in sums.where("column_name = ''").collect()}   # one row per fold
    n_all, y_all = (sum(t[i] for t in totals.values()) for i in (0, 1))
    general = F.lit(y_all / n_all if n_all else None).cast("double")
    for number, (n, y) in totals.items():
        general = F.when(F.col("fold") == number, F.lit((y_all - y) / (n_all - n) if n_all > n else None).cast("double")).otherwise(general)

    levels = F.array(*[F.struct(F.lit(c).alias("column_name"), fill_missing_level(F.col(c)).alias("level")) for c in columns])
    long = df.select(*keep, fold.alias("fold"), F.inline(levels))
    joined = long.join(every, keys, "left").join(own, [*keys, "fold"], "left")
    less = [F.col(c) - F.coalesce(f"{c}_own", F.lit(0)) for c in ("y", "n")]
    return joined.select(*keep, "column_name", F.coalesce(F.try_divide(*less).cast("double"), general).alias("value"))


def fit_target_encoding(train: DataFrame, id_col: str, label: str, columns: list[str], seed: int) -> DataFrame:
    """The stored ``level_sums`` of a training table, to encode it and any later rows."""
    return materialize(level_sums(train, id_col, label, columns, seed))
