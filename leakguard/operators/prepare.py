"""From raw train and test tables to cleaned train, validation and frozen test.

Steps: clean both tables; de-duplicate train on every column but the id
(label included), keeping the smallest id; drop train rows whose predictors
equal a test row's (null equal to null, whatever the labels); split the rest
into train and validation by exact class quotas. Test is cleaned only: never
de-duplicated, filtered or resampled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.functions.nulls import null_safe_equal
from leakguard.operators.clean import clean_table
from leakguard.operators.duplicates import dedup_keep_first
from leakguard.operators.split import assign_stratified_split
from leakguard.roles import DEFAULT_SEED, DEFAULT_VAL_FRACTION, Roles
from leakguard.session import materialize


@dataclass
class PreparedSplits:
    """Prepared rows (``id, split, label, family, predictors...``) and the row funnel."""

    frame: DataFrame
    raw_train_rows: int
    duplicates_removed: int
    twins_removed: int
    rows_kept: int
    seed: int
    val_fraction: float
    deduped: DataFrame | None = None   # de-duplicated train rows with a ``__twin`` flag


def mark_twins(left: DataFrame, right: DataFrame, key: list[str], flag: str) -> DataFrame:
    """``left`` with a boolean ``flag``: whether some ``right`` row has an equal key."""
    keys = right.select(*key).distinct()
    names = [f"{c}__r" for c in key]
    keys = keys.select(*[F.col(c).alias(n) for c, n in zip(key, names)],
                       F.lit(True).alias("__hit"))
    joined = left.join(keys, null_safe_equal(left, keys, key, names), "left_outer")
    return joined.select(*[left[c] for c in left.columns],
                         F.coalesce(F.col("__hit"), F.lit(False)).alias(flag))


def output_columns(roles: Roles, columns: list[str]) -> list[str]:
    family = [roles.family] if roles.family and roles.family in columns else []
    return [roles.id, "split", roles.target, *family, *roles.predictors(columns)]


def prepare_splits(train_raw: DataFrame, test_raw: DataFrame, roles: Roles,
                   seed: int = DEFAULT_SEED,
                   val_fraction: float = DEFAULT_VAL_FRACTION) -> PreparedSplits:
    train = clean_table(train_raw, roles)
    test = clean_table(test_raw, roles)
    columns = train.columns
    key = roles.dedup_key(columns)
    predictors = roles.predictors(columns)

    # Group sizes ride along with the de-duplication, so the raw row count
    # comes from the same pass instead of another scan of the training table.
    deduped = dedup_keep_first(train, key, roles.id, count_col="__copies")
    flagged = materialize(mark_twins(deduped, test, predictors, "__twin"))
    funnel = flagged.agg(F.count(F.lit(1)).alias("n"),
                         F.coalesce(F.sum("__copies"), F.lit(0)).alias("raw"),
                         F.count_if(F.col("__twin")).alias("twins")).collect()[0]
    raw_rows = funnel["raw"]
    flagged = flagged.drop("__copies")
    kept = flagged.where(~F.col("__twin")).drop("__twin")

    split = assign_stratified_split(kept, roles.id, roles.target, seed, val_fraction)
    test_rows = test.withColumn("split", F.lit("test"))
    out_cols = output_columns(roles, columns)
    frame = split.select(*out_cols).unionByName(test_rows.select(*out_cols))
    return PreparedSplits(
        frame=frame,
        raw_train_rows=raw_rows,
        duplicates_removed=raw_rows - funnel["n"],
        twins_removed=funnel["twins"],
        rows_kept=funnel["n"] - funnel["twins"],
        seed=seed,
        val_fraction=val_fraction,
        deduped=flagged,
    )
