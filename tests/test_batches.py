"""Sinks of micro-batches: merged runs, replayed batches and merges that were cut off."""

import pytest
from pyspark.sql import functions as F

from leakguard.session import scratch_path
from leakguard.sources.snapshots import newest_snapshot
from leakguard.streaming import batches
from leakguard.streaming.batches import open_sink, read_batches, write_batch


def _fill(spark, sink, numbers, merge=None):
    for n in numbers:
        write_batch(spark.createDataFrame([(n % 3, n)], "k long, v long").coalesce(1), sink, n, merge)


def _rows(spark, sink):
    return sorted(tuple(r) for r in read_batches(spark, sink).select("batch_id", "v").collect())


@pytest.fixture
def sink(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    path = scratch_path(spark, "sink")
    open_sink(spark, path, "k long, v long")
    return path


def test_readers_open_few_runs_after_many_batches(spark, sink):
    assert _rows(spark, sink) == []
    _fill(spark, sink, range(30))
    assert _rows(spark, sink) == [(n, n) for n in range(30)]
    assert len(newest_snapshot(spark, sink)["runs"]) <= 2 * 4


def test_a_replayed_batch_counts_once_even_if_it_was_merged(spark, sink):
    _fill(spark, sink, range(5))
    _fill(spark, sink, [4])
    open_sink(spark, sink, "k long, v long")
    assert _rows(spark, sink) == [(n, n) for n in range(5)]
    _fill(spark, sink, [5, 6])
    assert _rows(spark, sink) == [(n, n) for n in range(7)]


def test_a_merge_that_stops_halfway_loses_nothing(spark, sink):
    def stop(rows):
        raise RuntimeError("stopped")

    _fill(spark, sink, [0])
    with pytest.raises(RuntimeError):
        _fill(spark, sink, [1], stop)
    assert _rows(spark, sink) == [(0, 0)]
    _fill(spark, sink, [1, 2])
    assert _rows(spark, sink) == [(0, 0), (1, 1), (2, 2)]


def test_merging_may_keep_only_what_readers_need(spark, sink):
    def largest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"), F.max("batch_id").alias("batch_id"))

    _fill(spark, sink, range(26), largest)
    assert read_batches(spark, sink).count() < 10
    found = read_batches(spark, sink).groupBy("k").agg(F.max("v")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 24), (1, 25), (2, 23)]
