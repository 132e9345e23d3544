"""Short SHA-256 fingerprints of input files, computed by the executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# binaryFile reads a whole file into one value; Spark caps a value at 2 GiB.
MAX_VALUE_BYTES = 2 * 1024 ** 3 - 1
PIECE_BYTES = 8 * 1024 ** 2


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for path in batch.column("path").to_pylist():
            scheme, _, rest = path.partition(":")
            rest = "//" + rest if scheme == "file" and not rest.startswith("//") else rest
            store, name = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}")
            digest = hashlib.sha256()
            with store.open_input_stream(name) as stream:
                while piece := stream.read(PIECE_BYTES):
                    digest.update(piece)
            digests.append(digest.hexdigest()[:16])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())],
                                         ["path", "n_bytes", "sha256_16"])


def file_fingerprints(spark: SparkSession, paths: list[str], value_bytes: int = MAX_VALUE_BYTES) -> DataFrame:
    """One row per file under ``paths``: path, n_bytes and the first 16 hex digits of its SHA-256.

    Files of up to ``value_bytes`` are read by Spark, from any storage it knows. Larger ones are read
    piece by piece, which holds little in memory but needs local, HDFS, S3 or Google storage. Spark
    lists no empty files, so these have no row.
    """
    files = spark.read.format("binaryFile").load(paths).withColumn("n_bytes", F.col("length"))
    small = files.where(F.col("length") <= value_bytes).select(
        "path", "n_bytes", F.substring(F.sha2(F.col("content"), 256), 1, 16).alias("sha256_16"))
    large = files.where(F.col("length") > value_bytes).select("path", "n_bytes")
    return small.union(large.mapInArrow(_digests, "path string, n_bytes long, sha256_16 string"))
