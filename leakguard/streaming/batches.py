"""Sinks of micro-batches that stay quick to read.

Every micro-batch becomes a run of its own. When ``FAN_IN`` runs of one level have
gathered, they are merged into one run of the next, so a reader opens a number of runs
that grows with the logarithm of the number of batches. A snapshot names the runs that
count. A batch that is replayed after a failure starts again from the snapshot before
it, so it counts once; a merge that was cut off leaves the old runs in force. Runs that
were merged stay on disk for readers that still use them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.sources.snapshots import newest_snapshot, record_snapshot

FAN_IN = 8


def _version(batch_id: int, attempt: int | None = None) -> str:
    number = f"{batch_id + 1:020d}"   # the batch that opens a sink is -1
    return number if attempt is None else f"{number}-{attempt:020d}"


def _read(spark: SparkSession, sink: str, runs: list[dict]) -> DataFrame:
    return spark.read.parquet(*[f"{sink}/{run['name']}" for run in runs])


def write_batch(rows: DataFrame, sink: str, batch_id: int,
                merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write a micro-batch and record it.

    ``merge`` may shrink the rows of several batches (with their batch_id) to those that a
    reader still needs; without it merged runs hold all rows.
    """
    spark, attempt = rows.sparkSession, time.time_ns()
    before = newest_snapshot(spark, sink, _version(batch_id)) or {"runs": []}
    runs = [*before["runs"], {"name": f"run-{attempt}-0", "level": 0}]
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{sink}/{runs[-1]['name']}")
    while len(runs) >= FAN_IN and runs[-FAN_IN]["level"] == runs[-1]["level"]:
        level = runs[-1]["level"] + 1
        merged = _read(spark, sink, runs[-FAN_IN:])
        runs[-FAN_IN:] = [{"name": f"run-{attempt}-{level}", "level": level}]
        (merge(merged) if merge else merged).write.parquet(f"{sink}/{runs[-1]['name']}")
    record_snapshot(spark, sink, _version(batch_id, attempt), {"runs": runs})


def open_sink(spark: SparkSession, sink: str, schema) -> None:
    """Record an empty batch before the first, so that a sink can always be read."""
    if newest_snapshot(spark, sink) is None:
        write_batch(spark.createDataFrame([], schema), sink, -1)


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of all complete batches, with their batch_id."""
    return _read(spark, sink, newest_snapshot(spark, sink)["runs"])
