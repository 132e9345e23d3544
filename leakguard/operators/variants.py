"""The four preprocessing variants: linear or tree features, with or without
the leak columns.

All four share one fit: state is fitted once with the leak columns included
and the variants without them drop those columns' parameters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.functions.nulls import is_missing
from leakguard.operators import features as feat
from leakguard.roles import Roles


@dataclass(frozen=True)
class Variant:
    name: str
    family: str          # 'linear' or 'tree'
    include_leak: bool
    serves: str


# The variants, the models each one is meant for, and which are primary
# (those without leak columns are the ones reported).
VARIANTS = (
    Variant("linear", "linear", False, "LogisticRegression + NeuralNet"),
    Variant("linear_with_leak", "linear", True, "LogisticRegression + NeuralNet"),
    Variant("tree", "tree", False, "RandomForest + XGBoost"),
    Variant("tree_with_leak", "tree", True, "RandomForest + XGBoost"),
)


def fit_variants(train: DataFrame, roles: Roles, learn: str = "scales") -> dict[str, feat.FittedState]:
    widest = feat.fit(train, roles, include_leak=True, learn=learn)
    narrow = widest.without_leak()
    return {v.name: (widest if v.include_leak else narrow) for v in VARIANTS}


def feature_list(variant: Variant, state: feat.FittedState) -> list[str]:
    return state.linear_names() if variant.family == "linear" else state.tree_names()


def transform(variant: Variant, state: feat.FittedState, df: DataFrame,
              keep: list[str]) -> DataFrame:
    if variant.family == "linear":
        return feat.linear_transform(df, state, keep)
    return feat.tree_transform(df, state, keep)


def split_tables(frame: DataFrame) -> dict[str, DataFrame]:
    """The rows of each split of a table stored by split."""
    return {s: frame.where(F.col("split") == s).drop("split") for s in ("train", "val", "test")}


def check_splits(states: dict[str, feat.FittedState], splits: dict[str, DataFrame]) -> DataFrame:
    """Per variant and split: rows, null or NaN feature values, and whether the features are the fitted ones.

    A feature whose input column a split lacks is left out of that split's output, which
    makes ``same_columns`` false. The variants without leak columns are part of those with
    them, so every split is transformed once per family.
    """
    checks = []
    for family in ("linear", "tree"):
        own = [v for v in VARIANTS if v.family == family]
        widest = next(v for v in own if v.include_leak)
        for split, rows in splits.items():
            wide = transform(widest, states[widest.name].within(rows.columns), rows, [])
            kinds = {f.name: f.dataType for f in wide.schema.fields}
            sums, report = [], []
            for v in own:
                names = feature_list(v, states[v.name].within(rows.columns))
                missing = reduce(add, [is_missing(F.col(feat.quoted(n)), kinds[n]).cast("long") for n in names],
                                 F.lit(0).cast("long"))
                sums.append(F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias(v.name))
                same = F.lit(names == feature_list(v, states[v.name]))
                report.append(F.struct(
                    F.lit(v.name).alias("variant"), F.lit(split).alias("split"), F.col("n_rows"),
                    F.col(v.name).alias("n_missing"), same.alias("same_columns"),
                    ((F.col(v.name) == 0) & same).alias("passed")))
            checks.append(wide.agg(F.count(F.lit(1)).alias("n_rows"), *sums).select(F.inline(F.array(*report))))
    return reduce(DataFrame.unionByName, checks)


def describe_variants(spark: SparkSession, states: dict[str, feat.FittedState], seed: int) -> DataFrame:
    """Width, leak flag, served models and primary flag of each variant."""
    rows = [(v.name, len(feature_list(v, states[v.name])), v.include_leak, v.serves, not v.include_leak, seed)
            for v in VARIANTS]
    return spark.createDataFrame(rows, "variant string, n_features int, leak_included boolean, serves string, "
                                       "primary boolean, seed int")
