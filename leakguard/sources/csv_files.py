"""Reading headed flow CSV files from storage.

Files are read as lines and parsed like delivered export lines, so a file on
disk and the same file delivered as lines give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard.sources.exports import ingest_lines
from leakguard.sources.flow_schema import FLOW_SCHEMA


def read_flow_csv(spark: SparkSession, path: str, schema: T.StructType = FLOW_SCHEMA
                  ) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of headed CSV files under ``path``.

    Rejected lines carry file_name, reason and text: 'bad_header' for all lines of a file whose
    first line does not name the schema's columns in order, else 'field_count' or
    'bad_value:<column>'.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        (F.col("_metadata.file_block_start") == 0).alias("begins"),
        F.monotonically_increasing_id().alias("position"), F.col("value").alias("text"))
    # positions ascend within a block of a file, so the least one of its first block is the header's
    header = lines.where("begins").groupBy("file_name").agg(F.min("position").alias("header"))
    numbered = lines.join(header, "file_name").withColumn(
        "line_no", F.when(F.col("position") == F.col("header"), 1).otherwise(2))
    accepted, rejected = ingest_lines(numbered, schema)
    return accepted.select(*schema.fieldNames()), rejected.select("file_name", "reason", "text")
