"""Removal of lines that an earlier document already holds.

Known lines live in sorted runs on levels: each new batch of documents is
merge-anti-joined with the runs, and the lines left over become a run of their
own; when a level is full, its runs are merged into one run of the next level.
A line belongs to the document that brought it first, so later batches never
change what was decided before.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.storage import stored
from leakguard.llm.text_batches import (LOWER, SPACES, Chunk, chunks, mix, row_of, signed,
                                        span_hashes)
from leakguard.session import scratch_path
from leakguard.sources.snapshots import newest_snapshot, record_snapshot
from leakguard.sources.tables import read_table

MIN_KEY_CHARS = 10
KEY = ["key_a", "key_b"]


class LineRuns:
    """Sorted, bucketed runs of line keys with the first document of each key.

    The runs are files below ``folder``: whoever opens it later goes on with the lines known by
    then. One writer at a time may add lines.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint", fan_in: int = 3):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        known = newest_snapshot(spark, folder) or {
            "id_type": id_type, "buckets": int(spark.conf.get("spark.sql.shuffle.partitions")), "levels": []}
        self.id_type, self.buckets = known["id_type"], known["buckets"]
        self.levels: list[list[str]] = known["levels"]

    def add(self, keys: DataFrame) -> None:
        """Record the keys (columns key_a, key_b, doc_id) that no run holds yet."""
        fresh = keys.groupBy(*KEY).agg(F.min("doc_id").cast(self.id_type).alias("owner"))
        for run in self._runs():
            fresh = fresh.join(self._read(run).hint("merge"), KEY, "left_anti")
        self._write(fresh, 0)
        record_snapshot(self.spark, self.folder, f"{time.time_ns():020d}",
                        {"id_type": self.id_type, "buckets": self.buckets, "levels": self.levels})

    def owners(self) -> DataFrame:
        """One row per known key: key_a, key_b, owner."""
        return self._union(self._runs())

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _union(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._read, runs))

    def _read(self, run: str) -> DataFrame:
        """The run with its buckets, which only a table can declare; the table goes, the files stay."""
        path = f"{self.folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {run} (key_a BIGINT, key_b BIGINT, owner {self.id_type}) USING parquet "
                       f"CLUSTERED BY (key_a, key_b) SORTED BY (key_a, key_b) INTO {self.buckets} BUCKETS "
                       f"LOCATION '{path}'")
        keys = self.spark.table(run)
        self.spark.sql(f"DROP TABLE {run}")
        return keys

    def _write(self, keys: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.spark.sql(f"DROP TABLE {name}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._union(merged), level + 1)


def lines_of(chunk: Chunk, hashes: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, the first line of each row, and one or two hashes of each
    stripped, lower-cased line, 0 where it has under ``MIN_KEY_CHARS`` code points."""
    data, offsets = chunk.data, chunk.offsets
    breaks = np.flatnonzero(data == 10)
    first = np.concatenate([[0], np.cumsum(np.diff(np.searchsorted(breaks, offsets)) + 1)])
    opens, closes = np.ones(first[-1], bool), np.ones(first[-1], bool)
    opens[first[:-1]], closes[first[1:] - 1] = False, False
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    starts[opens], starts[~opens] = breaks + 1, offsets[:-1]
    ends[closes], ends[~closes] = breaks, offsets[1:]

    solid = np.append(np.flatnonzero(~SPACES[data]), len(data))
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    left = np.where(a < b, solid[a], 0)
    right = np.where(a < b, solid[b - 1] + 1, 0)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[right] - points[left] >= MIN_KEY_CHARS
    lowered = LOWER[data]
    keys = np.zeros((hashes, len(starts)), np.uint64)
    for which in range(hashes):
        keys[which, long] = span_hashes(lowered, left[long], right[long], which)
    return starts, ends, first, keys


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        _, _, first, keys = lines_of(chunk)
        rows, held = row_of(first), keys[0] != 0
        order = np.lexsort((keys[0][held], rows[held]))
        rows, a, b = rows[held][order], keys[0][held][order], keys[1][held][order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (a[1:] != a[:-1])
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id").take(pa.array(rows[new])), signed(a[new]), signed(b[new])],
            ["doc_id", *KEY])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        starts, ends, first, keys = lines_of(chunk, 1)
        listed = chunk.rows.column("dropped_keys")
        counts = np.asarray(listed.value_lengths().fill_null(0))
        unwanted = np.asarray(listed.flatten()).astype(np.int64).view(np.uint64)
        tag = mix(np.arange(len(chunk), dtype=np.uint64) + np.uint64(1))
        dropped = np.isin(keys[0] ^ tag[row_of(first)], unwanted ^ np.repeat(tag, counts))
        dropped &= keys[0] != 0
        texts = []
        for i in range(len(chunk)):
            if counts[i]:
                kept = np.flatnonzero(~dropped[first[i]:first[i + 1]]) + first[i]
                texts.append(b"\n".join(chunk.data[starts[k]:ends[k]].tobytes() for k in kept))
            else:
                texts.append(chunk.text(i))
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(np.diff(first)), pa.array(np.add.reduceat(dropped, first[:-1]).astype(np.int64)),
             chunk.rows.column("rest")],
            ["doc_id", "text", "n_lines", "n_dropped", "rest"])


def drop_repeated_lines(docs: DataFrame, batches: int = 4, known: str | None = None) -> DataFrame:
    """Drop every line whose key an earlier document (smaller integer doc_id) holds.

    A key is the line without white space at its ends, A-Z lower-cased; keys under ten code
    points are never dropped, and a document keeps repeats of its own lines. Returns
    doc_id, text (lines left, joined by a newline), n_lines, n_dropped and ``rest``, a struct of
    the other input columns. A null text is one empty line; rows without a doc_id keep their text;
    rows that share a doc_id are one document. An empty table gives an empty result.

    ``known`` is a folder that keeps the lines of all deliveries given to it: lines that another
    document of an earlier delivery holds are dropped too, and this delivery's lines are added.
    Deliveries with ascending doc_ids lose the same lines as one table of them all, and a delivery that
    is given again loses the same lines again.
    """
    rows = docs.select("doc_id", "text",
                       F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keys = stored(rows.where("doc_id is not null").select("doc_id", "text")
                  .mapInArrow(_line_keys, f"doc_id {id_type}, key_a long, key_b long"), "line-keys")

    runs = LineRuns(docs.sparkSession, known or scratch_path(docs.sparkSession, "line-runs"), id_type)
    cuts = sorted(set(keys.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = keys if low is None else keys.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))

    repeated = (keys.join(runs.owners(), KEY).where("doc_id <> owner")
                .groupBy("doc_id").agg(F.collect_list("key_a").alias("dropped_keys")))
    schema = rows.select("doc_id", "text", F.lit(0).cast("long").alias("n_lines"),
                         F.lit(0).cast("long").alias("n_dropped"), "rest").schema
    return rows.join(repeated, "doc_id", "left").mapInArrow(_without_lines, schema)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document before and after those of earlier documents are dropped."""
    out = drop_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
