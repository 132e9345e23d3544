"""Streaming confusion counts of submitted model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leakguard.operators import evaluate as ev
from leakguard.session import state_on_disk
from leakguard.streaming.batches import open_sink, read_batches, write_batch


def model_metrics_stream(scores: DataFrame, labels: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-model confusion counts over arriving score rows.

    Rows join the fixed test labels (stream-static), repeated (model,
    flow_id) rows are dropped with streaming de-duplication state, and the
    counts are a streaming aggregation whose complete result (one row per
    model) is written after every micro-batch. The current metrics are those
    of the latest batch. The labels are joined by merging, as broadcasting them would
    gather them in the driver again for every micro-batch.
    """
    scored = scores.join(labels.hint("merge"), "flow_id").dropDuplicates(["model", "flow_id"])
    pred = ev.hard_prediction(F.col("score"))
    y = F.col("label")
    counts = scored.groupBy("model").agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"), F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count(F.lit(1)).alias("__all"))

    open_sink(scores.sparkSession, sink, counts.schema)
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch_id))
              .option("checkpointLocation", checkpoint))
    with state_on_disk(scores.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_metrics(spark: SparkSession, sink: str) -> DataFrame:
    batches = read_batches(spark, sink)
    latest = batches.agg(F.max("batch_id")).collect()[0][0]
    return ev.with_rates(batches.where(F.col("batch_id") == latest).drop("batch_id"), ["model"])
