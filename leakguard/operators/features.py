"""Learned feature transforms: fit on training rows only, apply anywhere.

Fitting is a handful of aggregations over the training rows and yields small
state: per numeric column its median and quartiles, per categorical column a
vocabulary with counts, ordinal codes and the levels kept for one-hot
encoding. Applying state is a projection (plus a vocabulary join for ordinal
codes), so transforming a table never refits.

Two families of features:

* linear: numeric values filled with the training median and robust-scaled,
  ``(x - median) / IQR`` with an IQR below ten machine epsilons replaced by 1;
  categoricals as one-hot indicators of frequent levels plus a pool for the
  rest, where a level is frequent at 10 training rows and at most 29 stay when
  30 or more are frequent.
* tree: numeric values filled with the median, unscaled; categoricals as
  sorted-order codes from 0, unseen levels -1.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakguard.operators.clean import fill_missing_level
from leakguard.operators.quantiles import (exact_quantiles, median_filled_quantiles, non_null_counts,
                                           numeric_values)
from leakguard.roles import Roles
from leakguard.session import materialize

# Encoder limits: a level needs this many training rows to be frequent, and
# at most MAX_CATEGORIES - 1 frequent levels keep their own indicator.
MIN_FREQUENCY = 10
MAX_CATEGORIES = 30
# Scales below ten machine epsilons are replaced by 1.
SCALE_FLOOR = 10 * 2.220446049250313e-16
POOL_SUFFIX = "infrequent"


@dataclass(frozen=True)
class NumericParams:
    """What was learned of one column; what nobody asked for is None."""

    column: str
    median: float | None = None
    q25: float | None = None
    q75: float | None = None

    @property
    def scale(self) -> float:
        iqr = self.q75 - self.q25
        return 1.0 if iqr < SCALE_FLOOR else iqr


@dataclass
class FittedState:
    """Everything a transform needs. ``vocabulary`` is a Spark table
    (column_name, level, n, ordinal, kept); ``kept_levels`` and ``pooled``
    are its bounded one-hot part."""

    numeric: list[NumericParams]
    categorical: list[str]
    vocabulary: DataFrame
    kept_levels: dict[str, list[str]]
    pooled: dict[str, bool]
    include_leak: bool
    leak_columns: tuple[str, ...] = field(default_factory=tuple)

    def without_leak(self) -> "FittedState":
        """The same state with the leak columns' numeric parameters left out."""
        keep = [p for p in self.numeric if p.column not in self.leak_columns]
        return replace(self, numeric=keep, include_leak=False)

    def within(self, columns: list[str]) -> "FittedState":
        """The same state for a table that holds only ``columns``."""
        return replace(self, numeric=[p for p in self.numeric if p.column in columns],
                       categorical=[c for c in self.categorical if c in columns])

    def numeric_names(self) -> list[str]:
        return [p.column for p in self.numeric]

    def linear_names(self) -> list[str]:
        names = self.numeric_names()
        for c in self.categorical:
            names += [f"{c}_{level}" for level in self.kept_levels[c]]
            if self.pooled[c]:
                names.append(f"{c}_{POOL_SUFFIX}")
        check_unique_names(names)
        return names

    def tree_names(self) -> list[str]:
        return self.numeric_names() + list(self.categorical)


def check_unique_names(names: list[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        key = n.casefold()
        if key in seen:
            raise ValueError(f"feature names {seen[key]!r} and {n!r} differ only in case")
        seen[key] = n


# -- fitting -----------------------------------------------------------------------------------

def fit_medians(train: DataFrame, columns: list[str]) -> dict[str, float]:
    """Exact median of each column's non-null values; all-missing columns are absent."""
    q = exact_quantiles(train, columns, [0.5])
    return {c: q[c]["values"][0.5] for c in columns if c in q}


def fit_numeric(train: DataFrame, columns: list[str], learn: str = "scales") -> list[NumericParams]:
    """Median on non-null values, then quartiles of the median-filled values;
    columns without any non-null value are left out. ``learn`` is described at ``fit``."""
    if learn == "names":
        counts, _ = non_null_counts(numeric_values(train, columns), columns)
        return [NumericParams(c) for c in columns if counts[c]]
    if learn == "medians":
        return [NumericParams(c, median) for c, median in fit_medians(train, columns).items()]
    q = median_filled_quantiles(train, columns, [0.25, 0.75])
    return [NumericParams(c, q[c]["median"], q[c]["values"][0.25], q[c]["values"][0.75])
            for c in columns if c in q]


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long (column_name, level, n) counts with missing as ``__missing__``."""
    stacked = F.stack(F.lit(len(columns)), *[
        x for c in columns for x in (F.lit(c), fill_missing_level(F.col(c)))])
    return (df.select(stacked.alias("column_name", "level"))
            .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")))


def fit_vocabulary(train: DataFrame, columns: list[str],
                   min_frequency: int = MIN_FREQUENCY,
                   max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """(column_name, level, n, ordinal, kept) for every level seen in training.

    ``ordinal`` numbers levels from 0 in code-point order; ``kept`` marks the
    frequent levels that keep their own indicator: all of them, unless there
    are ``max_categories`` or more, then the first ``max_categories - 1`` by
    count descending and level descending.
    """
    counts = level_counts(train, columns)
    by_level = Window.partitionBy("column_name").orderBy("level")
    by_freq = Window.partitionBy("column_name").orderBy(F.desc("n"), F.desc("level"))
    per_col = Window.partitionBy("column_name")
    frequent = F.col("n") >= min_frequency
    ranked = counts.select(
        "column_name", "level", "n",
        (F.row_number().over(by_level) - 1).cast("double").alias("ordinal"),
        F.sum(frequent.cast("int")).over(per_col).alias("__n_frequent"),
        F.row_number().over(by_freq).alias("__freq_rank"))
    kept = frequent & ((F.col("__n_frequent") < max_categories)
                       | (F.col("__freq_rank") <= max_categories - 1))
    return ranked.select("column_name", "level", "n", "ordinal", kept.alias("kept"))


def summarize_vocabulary(vocabulary: DataFrame, columns: list[str]
                         ) -> tuple[dict[str, list[str]], dict[str, bool]]:
    """Kept levels per column (sorted by code point) and whether each column has a
    pool. Only the capped kept levels are collected."""
    stats = vocabulary.groupBy("column_name").agg(
        F.count_if(~F.col("kept")).alias("pooled"),
        F.array_sort(F.collect_list(F.when(F.col("kept"), F.col("level")))).alias("kept"))
    rows = {r["column_name"]: r for r in stats.collect()}
    kept = {c: list(rows[c]["kept"]) if c in rows else [] for c in columns}
    pooled = {c: bool(rows[c]["pooled"]) if c in rows else False for c in columns}
    return kept, pooled


def fit(train: DataFrame, roles: Roles, include_leak: bool = True,
        learn: str = "scales") -> FittedState:
    """Fit numeric parameters and vocabularies on cleaned training rows.

    Fitting with ``include_leak=True`` gives state for every variant:
    ``without_leak()`` derives the variant without leak columns, so medians
    are computed once.

    ``learn`` says how much is needed: 'levels' fits the vocabularies only, 'names' adds
    which numeric columns give a feature, 'medians' their medians (enough for tree
    features) and 'scales' their quartiles as well.
    """
    roles.check_numeric_types(train.schema, include_leak)
    columns = train.columns
    numeric = roles.numeric(columns, include_leak=include_leak)
    cats = roles.categoricals(columns)
    params = fit_numeric(train, numeric, learn) if learn != "levels" else []
    vocab = materialize(fit_vocabulary(train, cats))
    kept, pooled = summarize_vocabulary(vocab, cats)
    return FittedState(params, cats, vocab, kept, pooled, include_leak, tuple(roles.leak))


# -- applying ----------------------------------------------------------------------------------

def filled(p: NumericParams) -> Column:
    return F.coalesce(F.col(p.column).cast("double"), F.lit(p.median))


def scaled(p: NumericParams) -> Column:
    return (filled(p) - F.lit(p.median)) / F.lit(p.scale)


def one_hot_columns(state: FittedState) -> list[Column]:
    out = []
    for c in state.categorical:
        level = fill_missing_level(F.col(c))
        kept = state.kept_levels[c]
        for lv in kept:
            out.append((level == F.lit(lv)).cast("double").alias(f"{c}_{lv}"))
        if state.pooled[c]:
            pool = ~level.isin(kept) if kept else F.lit(True)
            out.append(pool.cast("double").alias(f"{c}_{POOL_SUFFIX}"))
    return out


def linear_transform(df: DataFrame, state: FittedState, keep: list[str]) -> DataFrame:
    """Wide linear features (named double columns in feature order) plus ``keep`` columns."""
    state.linear_names()
    return df.select(*keep, *[scaled(p).alias(p.column) for p in state.numeric],
                     *one_hot_columns(state))


def one_hot_feature(state: FittedState, column: str) -> Column:
    """The name of the indicator that is 1 for a row, or null when all are 0."""
    level = fill_missing_level(F.col(column))
    kept = state.kept_levels[column]
    own = F.concat(F.lit(f"{column}_"), level)
    pool = F.lit(f"{column}_{POOL_SUFFIX}") if state.pooled[column] else F.lit(None).cast("string")
    if not kept:
        return pool
    return F.when(level.isin(kept), own).otherwise(pool)


def ordinal_codes(df: DataFrame, state: FittedState, keep: list[str]) -> DataFrame:
    """``keep`` columns plus each categorical as its ordinal code (double), -1 if unseen.

    Each column is looked up in the stored vocabulary table, whose size in bytes
    tells Spark whether to broadcast it.
    """
    out = df.select(*keep, *[fill_missing_level(F.col(c)).alias(f"__lvl_{c}")
                             for c in state.categorical],
                    *[c for c in df.columns if c not in keep])
    for c in state.categorical:
        codes = state.vocabulary.where(F.col("column_name") == c).select(
            F.col("level").alias(f"__lvl_{c}"), F.col("ordinal").alias(f"__code_{c}"))
        out = out.join(codes, f"__lvl_{c}", "left")
    rest = [c for c in df.columns if c not in keep and c not in state.categorical]
    return out.select(*keep, *rest,
                      *[F.coalesce(F.col(f"__code_{c}"), F.lit(-1.0)).alias(c)
                        for c in state.categorical])


def tree_transform(df: DataFrame, state: FittedState, keep: list[str]) -> DataFrame:
    """Wide tree features: median-filled numerics and ordinal codes."""
    coded = ordinal_codes(df, state, keep)
    return coded.select(*keep, *[filled(p).alias(p.column) for p in state.numeric],
                        *state.categorical)


def quoted(name: str) -> str:
    """A column reference that takes ``name`` literally (dots, dashes, plus signs)."""
    return "`" + name.replace("`", "``") + "`"


def to_long(wide: DataFrame, keep: list[str], features: list[str],
            name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """One row per kept key and feature: (keep..., feature, value)."""
    stacked = F.stack(F.lit(len(features)), *[
        x for f in features for x in (F.lit(f), F.col(quoted(f)).cast("double"))])
    return wide.select(*keep, stacked.alias(name_col, value_col))


