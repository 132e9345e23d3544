"""Preparing splits from a flow table and delivered exports together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators.clean import clean_table
from leakguard.operators.duplicates import dedup_keep_first
from leakguard.operators.split import assign_stratified_split
from leakguard.operators.twins import remove_twins
from leakguard.roles import DEFAULT_SEED, DEFAULT_VAL_FRACTION, FLOW_ROLES, Roles
from leakguard.session import materialize, scratch_path
from leakguard.sources import exports as ex
from leakguard.sources.tables import read_table

ORIGIN = ["file_name", "row_no"]


def prepare_with_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation rows from flow_train and every export that passes its check."""
    out = scratch_path(spark, "combined")
    tables = [read_table(spark, folder, name) for name in ("flow_train", "flow_test", "export_lines", "export_manifest")]
    return write_combined_splits(*tables, out)


def write_combined_splits(train: DataFrame, test: DataFrame, lines: DataFrame, manifest: DataFrame, out: str,
                          roles: Roles = FLOW_ROLES, seed: int = DEFAULT_SEED,
                          val_fraction: float = DEFAULT_VAL_FRACTION) -> DataFrame:
    """Clean, de-duplicate and split ``train`` and the exports' rows as one table; returns the rows written.

    Exports that fail their check are not read; those that nobody announced are. Of equal rows the
    one from ``train`` stays, then that of the first file and line. Rows with the predictors of a test
    row are left out. Writes ``<out>/splits`` by split, ``<out>/quarantine`` (file, line and reason of lines
    that do not fit or have no label) and ``<out>/exports`` (deliveries used, with their fingerprints).
    """
    spark = train.sparkSession
    used = ex.latest_deliveries(ex.passed_exports(lines, ex.verify_deliveries(lines, manifest)))
    accepted, rejected = ex.ingest_lines(used)
    accepted = materialize(accepted)
    unlabelled = accepted.where(F.col(roles.target).isNull())
    place = ["file_name", "line_no"]
    rejected.select(*place, "reason").unionByName(unlabelled.select(*place, F.lit("no_label").alias("reason"))).write.parquet(
        f"{out}/quarantine")
    ex.fingerprint_deliveries(used).write.parquet(f"{out}/exports")

    flows = train.withColumn("file_name", F.lit(None).cast("string")).withColumn("row_no", F.col(roles.id))
    delivered = accepted.where(F.col(roles.target).isNotNull()).drop("landed_at").withColumnRenamed("line_no", "row_no")
    names = [c for c in train.columns if c != roles.id]

    def cleaned(df: DataFrame) -> DataFrame:
        """Cleaned rows behind their origin; train rows sort before those of files."""
        origin = F.struct(F.col("file_name").isNotNull().alias("delivered"), *ORIGIN).alias("origin")
        return clean_table(df.select(origin, *names), roles)

    both = cleaned(flows).unionByName(cleaned(delivered))
    roles.check_numeric_types(both.drop("origin").schema)
    kept = dedup_keep_first(both, names, "origin", count_col=None)
    kept = remove_twins(kept, clean_table(test, roles), roles.predictors(names))
    # The text whose seeded hash orders the rows: the id, or file and line.
    kept = materialize(kept.select("origin.*", *names).withColumn("row_key", F.concat_ws(":", *ORIGIN)).drop("delivered"))
    split = assign_stratified_split(kept, "row_key", roles.target, seed, val_fraction)
    columns = [*ORIGIN, "split", roles.target, *([roles.family] if roles.family in names else []), *roles.predictors(names)]
    split.select(*columns).write.partitionBy("split").parquet(f"{out}/splits")
    return spark.read.parquet(f"{out}/splits").select(*columns)
