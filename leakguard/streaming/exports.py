"""Streaming ingestion of export lines as deliveries land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leakguard.sources import exports as ex
from leakguard.sources.flow_schema import FLOW_SCHEMA
from leakguard.streaming.batches import open_sink, read_batches, write_batch


def ingest_stream(arriving_lines: DataFrame, root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving lines once and keep them with the deliveries they came in.

    Which delivery of a file counts is decided when the sink is read, so a delivery may be split
    across batches, land late, or have no usable line at all.
    """
    spark = arriving_lines.sparkSession
    lines = spark.createDataFrame([], arriving_lines.schema)
    open_sink(spark, f"{root}/lines", ex.parse_lines(lines).schema)
    open_sink(spark, f"{root}/deliveries", ex.delivery_headers(lines).schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(ex.parse_lines(batch), f"{root}/lines", batch_id, _once)
        write_batch(ex.delivery_headers(batch), f"{root}/deliveries", batch_id)
        batch.unpersist()

    writer = (arriving_lines.writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _once(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["file_name", "landed_at", "line_no"])


def _ingested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    parsed = read_batches(spark, f"{root}/lines").drop("batch_id")
    headers = read_batches(spark, f"{root}/deliveries").groupBy("file_name", "landed_at").agg(
        F.max("header_ok").alias("header_ok"))
    return ex.accept_lines(_once(parsed), headers)


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of each file's latest delivery."""
    return _ingested(spark, root)[0].select("file_name", "line_no", "landed_at", *FLOW_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each file's latest delivery that do not fit, with the reason."""
    return _ingested(spark, root)[1]


def capture_balance(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows per capture date and label."""
    return ingested_rows(spark, root).groupBy(
        ex.capture_date(F.col("file_name")).alias("capture_date"), "label").agg(F.count("*").alias("n"))
