"""Streaming jobs run to completion over the flow tables.

Each job reads its table as a stream of arriving files, in a few micro-batches however
many files there are, runs until every available file is consumed (trigger ``availableNow``) and returns what its
sink holds then. Sinks and checkpoints go to a fresh folder below the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.roles import FLOW_ROLES
from leakguard.session import scratch_path
from leakguard.sources.tables import read_stream_table, read_table
from leakguard.streaming import exports as sx
from leakguard.streaming import flows as sf
from leakguard.streaming import metrics as sm

ROLES = FLOW_ROLES
#: Micro-batches that a table is dealt to, at most.
BATCHES = 4


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_twin_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving training flows without twins of frozen test flows."""
    root = scratch_path(spark, "stream-twin-filter")
    _run(sf.twin_filter_stream(read_stream_table(spark, folder, "flow_train", BATCHES),
                               read_table(spark, folder, "flow_test"), ROLES,
                               f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink").select(ROLES.id, ROLES.target)


def stream_dedup_train(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving training flows de-duplicated, keeping each group's smallest id."""
    root = scratch_path(spark, "stream-dedup")
    _run(sf.dedup_stream(read_stream_table(spark, folder, "flow_train", BATCHES), ROLES,
                         f"{root}/sink", f"{root}/checkpoint"))
    return sf.deduplicated_rows(spark, f"{root}/sink", ROLES).select(ROLES.id, ROLES.target)


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines ingested as they land; a re-delivery replaces the file's rows."""
    root = scratch_path(spark, "stream-ingest")
    _run(sx.ingest_stream(read_stream_table(spark, folder, "export_lines", BATCHES),
                          f"{root}/sink", f"{root}/checkpoint"))
    return sx.ingested_rows(spark, f"{root}/sink")


def stream_capture_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Flows per capture day and label from arriving exports, corrected on re-delivery."""
    root = scratch_path(spark, "stream-capture")
    _run(sx.ingest_stream(read_stream_table(spark, folder, "export_lines", BATCHES),
                          f"{root}/sink", f"{root}/checkpoint"))
    return sx.capture_balance(spark, f"{root}/sink")


def stream_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-model confusion counts and rates over arriving score rows."""
    root = scratch_path(spark, "stream-metrics")
    labels = read_table(spark, folder, "flow_test").select(
        F.col(ROLES.id).alias("flow_id"), F.col(ROLES.target).alias("label"))
    _run(sm.model_metrics_stream(read_stream_table(spark, folder, "model_scores", BATCHES), labels,
                                 f"{root}/sink", f"{root}/checkpoint"))
    return sm.current_metrics(spark, f"{root}/sink")
