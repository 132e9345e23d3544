"""Batch jobs that read tables and write their results.

These are the pipeline's steps as a data team runs them: each reads its
inputs from paths, writes its outputs as tables, and returns a short summary.

1. ``prepare``   raw train and test flows -> splits partitioned by split,
                 plus the split manifest beside them
2. ``features``  prepared splits -> saved state of the four variants, their
                 feature lists, validation and manifest
3. ``baselines`` prepared splits -> the baseline report table
4. ``ingest``    delivered export lines (+ manifest) -> typed flows and a
                 quarantine of rejected lines
5. ``apply``     flows and a variant's saved state -> features
6. ``featurize`` delivered export lines and a variant's saved state -> features
7. ``profile``   raw flow tables -> profile and leakage tables
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import evaluate as ev
from leakguard.operators import variants as var
from leakguard.operators.clean import clean_table
from leakguard.operators.prepare import prepare_splits
from leakguard.plans import leakage, profiling
from leakguard.plans.evaluation import report_of
from leakguard.plans.exports import featurize_exports_job, ingest_exports_job
from leakguard.plans.features import apply_state_from, save_variants, write_manifest
from leakguard.plans.preparation import manifest_of, split_balance_of
from leakguard.roles import DEFAULT_SEED, DEFAULT_VAL_FRACTION, FLOW_ROLES, Roles
from leakguard.session import materialize
from leakguard.sources.csv_files import read_flow_csv

__all__ = ["prepare_job", "features_job", "baselines_job", "ingest_exports_job",
           "featurize_exports_job", "apply_job", "profile_job", "read_flows"]

# The tables that profile_job writes.
PROFILES = (profiling.table_shape, profiling.class_balance, profiling.text_column_audit,
            profiling.missing_profile, profiling.preclean_max, profiling.duplicate_profile,
            profiling.split_overlap, profiling.category_levels, profiling.category_drift,
            leakage.threshold_sweep, leakage.class_histogram, leakage.top_values_by_class,
            leakage.leak_column_scan)


def prepare_job(spark: SparkSession, train: DataFrame, test: DataFrame, out: str,
                roles: Roles = FLOW_ROLES, seed: int = DEFAULT_SEED,
                val_fraction: float = DEFAULT_VAL_FRACTION, flag_col: str = "is_ftp_login") -> dict:
    """Write ``<out>/splits`` (partitioned by split), ``<out>/split_manifest``
    and ``<out>/split_balance``. Test rows are written unfiltered."""
    prep = prepare_splits(train, test, roles, seed, val_fraction)
    prep.frame.write.partitionBy("split").parquet(f"{out}/splits")
    written = spark.read.parquet(f"{out}/splits")
    prep.frame = written.select(*prep.frame.columns)
    manifest = manifest_of(prep, train, test, flag_col)
    manifest.coalesce(1).write.json(f"{out}/split_manifest")
    split_balance_of(written).coalesce(1).write.json(f"{out}/split_balance")
    return manifest.collect()[0].asDict()


def read_flows(spark: SparkSession, path: str, rejected: str) -> DataFrame:
    """Flows from Parquet or, for a path that ends in .csv, from headed CSV files,
    whose lines that do not fit are written to ``rejected``."""
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    rows, bad = read_flow_csv(spark, path)
    bad.write.parquet(rejected)
    return materialize(rows)


def profile_job(spark: SparkSession, folder: str, out: str) -> dict:
    """Write each profile and leakage table of the flow tables in ``folder`` to ``<out>/<its name>``."""
    for profile in PROFILES:
        profile(spark, folder).write.parquet(f"{out}/{profile.__name__}")
    return {"tables": [profile.__name__ for profile in PROFILES]}


def features_job(spark: SparkSession, splits: str, out: str, roles: Roles = FLOW_ROLES,
                 seed: int = DEFAULT_SEED) -> dict:
    """Fit the four variants on the train split, save each one's state under
    ``<out>/<variant>``, transform every split and fail on missing values or
    differing columns. Writes ``<out>/feature_lists``, ``<out>/validation``, ``<out>/manifest``
    and ``<out>/input_fingerprints``."""
    tables = var.split_tables(spark.read.parquet(splits))
    states = var.fit_variants(tables["train"], roles)
    save_variants(spark, states, tables, out, seed)
    write_manifest(var.describe_variants(spark, states, seed), [splits], out)
    return {v.name: len(var.feature_list(v, states[v.name])) for v in var.VARIANTS}


def apply_job(spark: SparkSession, flows: DataFrame, state: str, out: str, roles: Roles = FLOW_ROLES) -> dict:
    """Clean ``flows`` and write their features by the saved state of one variant, one row per
    flow and feature."""
    apply_state_from(spark, state, clean_table(flows, roles), [roles.id]).write.parquet(out)
    return {"values": spark.read.parquet(out).count()}


def baselines_job(spark: SparkSession, splits: str, out: str, roles: Roles = FLOW_ROLES,
                  seed: int = DEFAULT_SEED) -> list[dict]:
    """Score the majority and prior baselines, learned on the train split, on
    val and test; write the report table to ``out``."""
    frame = spark.read.parquet(splits)
    counts = ev.class_counts(frame.where(F.col("split") == "train"), roles.target)
    rows = frame.where(F.col("split").isin("val", "test")).select(roles.id, roles.target, "split")
    most = ev.majority_predictions(rows, roles.id, roles.target, ev.majority_class(counts),
                                   keep=("split",))
    prior = ev.prior_predictions(rows, roles.id, roles.target, ev.positive_share(counts), seed,
                                 keep=("split",))
    preds = (most.withColumn("strategy", F.lit("most_frequent"))
             .unionByName(prior.withColumn("strategy", F.lit("stratified"))))
    report = report_of(preds)
    report.coalesce(1).write.parquet(out)
    return [r.asDict() for r in spark.read.parquet(out).collect()]
