"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leakguard.session import scratch_path


def stored(df: DataFrame, purpose: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so they need no earlier shuffle when an
    executor is lost, and read only the columns they use.
    """
    path = scratch_path(df.sparkSession, purpose)
    writer = df.write
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
