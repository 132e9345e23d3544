"""Reading named Parquet tables from a folder."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(folder, name))


def stream_source_pattern(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source wants a folder or a glob; a single file is turned into a
    glob that matches exactly that file.
    """
    if os.path.isfile(path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream_table(spark: SparkSession, folder: str, name: str, batches: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of arriving files, with the batch schema.

    The files that are there now arrive in ``batches`` micro-batches at most. A micro-batch costs
    a pass over fixed tables and stored state, so their number must not grow with the files.
    """
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if batches:
        reader = reader.option("maxFilesPerTrigger", max(1, math.ceil(len(table.inputFiles()) / batches)))
    return reader.parquet(stream_source_pattern(path))
