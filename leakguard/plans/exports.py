"""Jobs over the delivered flow exports: verification, fingerprints,
ingestion into typed rows, feed health and featurization of new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from leakguard.operators.clean import clean_table
from leakguard.plans.features import apply_state_from, fit_on_train
from leakguard.roles import DEFAULT_SEED, FLOW_ROLES
from leakguard.session import scratch_path
from leakguard.sources import exports as ex
from leakguard.sources.flow_schema import FLOW_SCHEMA
from leakguard.sources.state_store import save_state
from leakguard.sources.tables import read_table

ROLES = FLOW_ROLES


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def verify_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per due export: presence, row count, column count and header ends."""
    return ex.verify_deliveries(_lines(spark, folder), read_table(spark, folder, "export_manifest"))


def fingerprint_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Size and short SHA-256 of every delivery of every export."""
    return ex.fingerprint_deliveries(_lines(spark, folder))


def ingest_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flow rows of every accepted line of each export's latest delivery."""
    accepted, _ = ex.ingest_lines(_lines(spark, folder), FLOW_SCHEMA)
    return accepted.drop("landed_at")


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, lateness and line counts of every delivered export."""
    lines = _lines(spark, folder)
    accepted, _ = ex.ingest_lines(lines, FLOW_SCHEMA)
    return ex.quality_report(lines, accepted)


def featurize_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Linear features of accepted export rows, using state fitted on training
    flows, saved, and read back (never refitted on the new rows)."""
    state = fit_on_train(spark, folder)
    path = scratch_path(spark, "linear-state")
    save_state(state, path, "linear", DEFAULT_SEED, state.linear_names())
    accepted, _ = ex.ingest_lines(_lines(spark, folder), FLOW_SCHEMA)
    rows = clean_table(accepted.drop("landed_at"), ROLES)
    return apply_state_from(spark, path, rows, ["file_name", "line_no"])


def ingest_exports_job(spark: SparkSession, lines: DataFrame, manifest: DataFrame | None,
                       out: str) -> dict[str, int]:
    """Ingest exports into ``out``: accepted rows as a flow table partitioned by
    file, rejected lines with their reason in a quarantine table. With a
    manifest, exports whose verification fails are not read at all."""
    if manifest is not None:
        verdicts = ex.verify_deliveries(lines, manifest)
        verdicts.write.parquet(f"{out}/verification")
        lines = ex.passed_exports(lines, spark.read.parquet(f"{out}/verification"))
    accepted, rejected = ex.ingest_lines(lines, FLOW_SCHEMA)
    accepted.write.partitionBy("file_name").parquet(f"{out}/flows")
    rejected.write.parquet(f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/flows").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    return {"accepted": written, "quarantined": quarantined}


def featurize_exports_job(spark: SparkSession, lines: DataFrame, state_path: str,
                          out: str, manifest: DataFrame | None = None) -> dict[str, int]:
    """Write features of accepted export rows, one folder per export, using saved
    state (refusing state of another format version). With a manifest, exports
    whose verification fails are not read at all."""
    if manifest is not None:
        lines = ex.passed_exports(lines, ex.verify_deliveries(lines, manifest))
    accepted, _ = ex.ingest_lines(lines, FLOW_SCHEMA)
    rows = clean_table(accepted.drop("landed_at"), ROLES)
    features = apply_state_from(spark, state_path, rows, ["file_name", "line_no"])
    features.write.partitionBy("file_name").parquet(out)
    return {"values": spark.read.parquet(out).count()}
