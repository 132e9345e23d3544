"""Jobs that find or close leaks between training and test flows which exact row matching leaves open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators.clean import clean_table
from leakguard.operators.drift import largest_gaps
from leakguard.operators.duplicates import dedup_keep_first
from leakguard.operators.grouped_split import assign_grouped_split
from leakguard.operators.near_twins import near_twins
from leakguard.operators.prepare import mark_twins
from leakguard.operators.twins import remove_twins
from leakguard.plans.features import stored_splits
from leakguard.roles import DEFAULT_SEED, DEFAULT_VAL_FRACTION, FLOW_ROLES, Roles
from leakguard.session import materialize, scratch_path
from leakguard.sources.tables import read_table

ROLES = FLOW_ROLES
#: TCP base sequence numbers are drawn anew for every connection.
RANDOM_COLUMNS = ("stcpb", "dtcpb")


def _clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return clean_table(read_table(spark, folder, name), ROLES)


def numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Largest gap between the distributions of each numeric predictor in the prepared train and test splits."""
    splits = stored_splits(spark, folder)
    gaps = largest_gaps(splits["train"], splits["test"], ROLES.numeric(splits["train"].columns, include_leak=True))
    return gaps.select("column_name", F.col("n_left").alias("n_train"), F.col("n_right").alias("n_test"), "max_gap")


def prepare_grouped_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Group and split of every training row that no test row looks like; the splits are written."""
    out = scratch_path(spark, "grouped-splits")
    write_grouped_splits(_clean(spark, folder, "flow_train"), _clean(spark, folder, "flow_test"), out)
    return spark.read.parquet(out).where("split != 'test'").select("id", "group_id", "split", "label")


def write_grouped_splits(train: DataFrame, test: DataFrame, out: str, roles: Roles = ROLES, seed: int = DEFAULT_SEED,
                         val_fraction: float = DEFAULT_VAL_FRACTION) -> None:
    """Write cleaned rows partitioned by split: rows of ``train`` that are equal to a model, which does not
    see the leak columns, fall on one side, and those that equal a test row are left out. Test rows are
    written unfiltered."""
    visible = [c for c in roles.predictors(train.columns) if c not in roles.leak]
    deduped = dedup_keep_first(train, roles.dedup_key(train.columns), roles.id, count_col=None)
    kept = materialize(remove_twins(deduped, test, visible))   # read for the labels, the groups and their sides
    split = assign_grouped_split(kept, roles.id, roles.target, visible, seed, val_fraction)
    rest = test.withColumn("group_id", F.lit(None).cast("long")).withColumn("split", F.lit("test"))
    split.unionByName(rest).write.partitionBy("split").parquet(out)


def near_test_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows that all but equal some test row, how many, and whether an exact twin is among them."""
    train, test = _clean(spark, folder, "flow_train"), _clean(spark, folder, "flow_test")
    predictors = ROLES.predictors(train.columns)
    numeric = [c for c in ROLES.numeric(train.columns, include_leak=True) if c not in RANDOM_COLUMNS]
    near = near_twins(train, test, numeric, ROLES.categoricals(train.columns), ROLES.id)
    marked = mark_twins(train.join(near, ROLES.id), test, predictors, "exact")
    return marked.select("id", "label", F.col("n_right_rows").alias("n_test_rows"), "exact")
