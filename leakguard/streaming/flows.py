"""Streaming jobs over arriving training flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leakguard.operators.clean import clean_table
from leakguard.operators.twins import without_keys
from leakguard.roles import Roles
from leakguard.session import scratch_path, state_on_disk
from leakguard.streaming.batches import open_sink, read_batches, write_batch


def twin_filter_stream(arriving: DataFrame, frozen_test: DataFrame, roles: Roles, sink: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append arriving training rows (id, label) whose predictors equal no
    frozen test row's, null equal to null. The test table is read once, for its
    distinct keys; each micro-batch is anti-joined with those and written by the
    exactly-once file sink."""
    train = clean_table(arriving, roles)
    predictors = roles.predictors(train.columns)
    spark = arriving.sparkSession
    path = scratch_path(spark, "test-keys")
    clean_table(frozen_test, roles).select(*predictors).distinct().write.parquet(path)
    kept = without_keys(train, spark.read.parquet(path), predictors).select(roles.id, roles.target)
    writer = (kept.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def dedup_stream(arriving: DataFrame, roles: Roles, sink: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per group of equal cleaned rows (all columns but the id),
    the one with the smallest id seen so far.

    A streaming aggregation keeps every group's smallest id in the state
    store, on local disk, and emits only the groups that changed in a micro-batch (update
    mode). These are appended to the sink; ``deduplicated_rows`` reads it.
    """
    clean = clean_table(arriving, roles)
    key = roles.dedup_key(clean.columns)
    groups = clean.groupBy(*key).agg(F.min(roles.id).alias(roles.id))
    open_sink(arriving.sparkSession, sink, groups.schema)

    def smallest(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*key).agg(F.min(roles.id).alias(roles.id), F.max("batch_id").alias("batch_id"))

    writer = (groups.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch_id, smallest))
              .option("checkpointLocation", checkpoint))
    with state_on_disk(arriving.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def deduplicated_rows(spark: SparkSession, sink: str, roles: Roles) -> DataFrame:
    """The kept row of every group: a later change of a group always has a smaller id."""
    changes = read_batches(spark, sink)
    key = [c for c in changes.columns if c not in (roles.id, "batch_id")]
    return changes.groupBy(*key).agg(F.min(roles.id).alias(roles.id)).select(roles.id, *key)
