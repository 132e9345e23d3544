"""Removal of long passages that an earlier document already holds.

Windows of consecutive words are found by their minimiser, the smallest hash of a
shorter word run inside the window. Neighbouring windows share it, so they are
handled together as one string (a super-k-mer). Exact copies of a string need no
look inside: all their windows start first where the string does. Only the first
copy of a string whose minimiser also occurs in other strings travels, packed, to
the minimiser's bucket, where its windows are sorted and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.storage import stored
from leakguard.llm.text_batches import (SPACES, Chunk, chunks, mix, row_of, run_hashes, sequence_hashes,
                                        signed, span_hashes, spans, whole_groups)
from leakguard.sources.tables import read_table

WINDOW_WORDS = 50
#: A long inner run makes chance repeats rare; 50 - 20 + 1 runs of it lie in a window.
MINIMISER_WORDS = 20
#: Different strings of one minimiser beyond this number are counted in several buckets.
BUCKET_STRINGS = 1_000


def _super_windows(chunk: Chunk):
    """Word spans of the chunk and its super-k-mers: row, first word, number of windows, minimiser, hash."""
    starts, ends, first = spans(chunk, ~SPACES)
    words = span_hashes(chunk.data, starts, ends)
    runs = sequence_hashes(words, MINIMISER_WORDS)
    count = max(0, len(starts) - WINDOW_WORDS + 1)
    if not count:
        none = np.zeros(0, np.int64)
        return starts, ends, first, none, none, none, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    least, reach, width = runs, 1, WINDOW_WORDS - MINIMISER_WORDS + 1
    while 2 * reach <= width:   # sliding minimum by doubling
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:count], least[width - reach:][:count])
    rows = row_of(first)
    whole = rows[:count] == rows[WINDOW_WORDS - 1:]
    least, at = least[whole], np.flatnonzero(whole)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(at) != 1) | (rows[at[1:]] != rows[at[:-1]])
    heads = np.flatnonzero(new)
    windows = np.diff(np.append(heads, len(at)))
    prints = run_hashes(words, at[heads], windows + WINDOW_WORDS - 1)
    return starts, ends, first, rows[at[heads]], at[heads], windows, least[heads], prints


def _super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        _, _, first, rows, at, windows, least, prints = _super_windows(chunk)
        owner = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id").take(owner), chunk.rows.column("text_key").take(owner),
             pa.array((at - first[rows]).astype(np.int32)), pa.array(windows.astype(np.int32)),
             signed(least), signed(prints)],
            ["doc_id", "text_key", "word", "windows", "minimiser", "print"])


def _buckets(prints: np.ndarray, rows: np.ndarray, listed: pa.ListArray) -> np.ndarray:
    """Number of buckets that the row's list gives for each (row, string hash), 0 if it is not listed."""
    tag = mix(np.arange(len(listed), dtype=np.uint64) + np.uint64(1))
    inner = listed.flatten()
    known = np.asarray(inner.field("print")).view(np.uint64) ^ np.repeat(tag, np.asarray(listed.value_lengths()))
    order = np.argsort(known)
    wanted = prints ^ tag[rows]
    at = np.minimum(np.searchsorted(known[order], wanted), len(known) - 1)
    return np.where(known[order][at] == wanted, np.asarray(inner.field("buckets"))[order][at], 0)


def _window_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of every window of the packed strings."""
    hashes, rows, places, seen = [], [], [], 0
    for chunk in chunks(iter([batch]), "packed"):
        starts, ends, first = spans(chunk, ~SPACES)
        count = np.diff(first) - WINDOW_WORDS + 1
        row = np.repeat(np.arange(len(chunk)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        hashes.append(sequence_hashes(span_hashes(chunk.data, starts, ends), WINDOW_WORDS)[first[row] + place])
        rows.append(row + seen)
        places.append(place)
        seen += len(chunk)
    return np.concatenate(hashes), np.concatenate(rows), np.concatenate(places)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed strings of each text, once for every bucket that counts one of their windows."""
    for chunk in chunks(batches):
        starts, ends, first, rows, at, windows, least, prints = _super_windows(chunk)
        buckets = _buckets(prints, rows, chunk.rows.column("strings"))
        rows, at, windows, least, buckets = (x[buckets > 0] for x in (rows, at, windows, least, buckets))
        if not len(rows):
            continue
        packed = pa.array([b" ".join(chunk.data[starts[w]:ends[w + n + WINDOW_WORDS - 2]].tobytes().split())
                           for w, n in zip(at, windows)], pa.binary())
        hashes, string, _ = _window_hashes(pa.record_batch([packed], ["packed"]))
        string, part = np.unique(np.stack([string, hashes % buckets.astype(np.uint64)[string]]).astype(np.int64),
                                 axis=1)
        owner = pa.array(rows[string])
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id").take(owner), chunk.rows.column("text_key").take(owner),
             pa.array((at - first[rows])[string].astype(np.int32)),
             signed(mix(least[string] + part.astype(np.uint64))), pa.array(part.astype(np.int32)),
             pa.array(buckets[string].astype(np.int32)), packed.take(pa.array(string))],
            ["doc_id", "text_key", "word", "bucket", "part", "buckets", "packed"])


def _earlier_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that a string of a smaller doc_id in the same bucket holds too."""
    for batch in whole_groups(batches, "bucket"):
        hashes, rows, places = _window_hashes(batch)
        own = hashes % np.asarray(batch.column("buckets")).astype(np.uint64)[rows] == \
            np.asarray(batch.column("part")).astype(np.uint64)[rows]
        hashes, rows, places = hashes[own], rows[own], places[own]
        docs = np.asarray(batch.column("doc_id"))[rows]
        order = np.lexsort((docs, hashes))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(hashes[order]) != 0
        lowest = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        late = order[docs[order] > lowest]
        owner = pa.array(rows[late])
        word = np.asarray(batch.column("word"))[rows[late]] + places[late]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(owner), batch.column("text_key").take(owner),
             pa.array(word.astype(np.int32)), pa.array(np.ones(len(late), np.int32))],
            ["doc_id", "text_key", "word", "windows"])


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        starts, ends, first = spans(chunk, ~SPACES)
        listed = chunk.rows.column("repeats")
        counts = np.asarray(listed.value_lengths().fill_null(0))
        inner = listed.flatten()
        at = np.asarray(inner.field("word")).astype(np.int64) + np.repeat(first[:-1], counts)
        end = at + np.asarray(inner.field("windows")) + WINDOW_WORDS - 1
        edge = np.bincount(at, minlength=len(starts) + 1) - np.bincount(end, minlength=len(starts) + 1)
        covered = np.cumsum(edge)[:-1] > 0
        texts = []
        for i in range(len(chunk)):
            words = chunk.text(i).split()
            if counts[i]:
                words = [words[k] for k in np.flatnonzero(~covered[first[i]:first[i + 1]])]
            texts.append(b" ".join(words))
        removed = np.concatenate([[0], np.cumsum(covered)])
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(np.diff(first)), pa.array(np.diff(removed[first]))],
            ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove words inside any 50-word window that also starts in a document with a smaller doc_id.

    Words are runs without white space, compared unchanged; windows are judged on the input.
    Returns doc_id, text (words left, joined by one space), n_words and n_removed, one row per
    input row. A null text has no words. Rows that share a doc_id are one document, so they
    never remove each other's words; rows without a doc_id neither lose nor remove words.
    An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    place = "doc_id long, text_key long, word int, "
    found = stored(texts.where("doc_id is not null")
                   .mapInArrow(_super_kmers, place + "windows int, minimiser long, print long"), "super-k-mers")
    shared = (found.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("minimiser"))
    held = stored(found.join(shared, "minimiser"), "shared")
    string = ["minimiser", "print"]
    strings = stored(held.groupBy(*string).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")),
                     "strings")
    copies = (held.join(strings.where("first < last"), string).where("doc_id > first")
              .select("doc_id", "text_key", "word", "windows"))

    mixed = (strings.groupBy("minimiser").agg(F.count("*").alias("strings")).where("strings > 1")
             .select("minimiser", F.ceil(F.col("strings") / BUCKET_STRINGS).cast("int").alias("buckets")))
    wanted = (strings.join(mixed, "minimiser").groupBy(F.col("first").alias("doc_id"))
              .agg(F.collect_list(F.struct("print", "buckets")).alias("strings")))
    packed = texts.join(wanted, "doc_id").mapInArrow(
        _packed, place + "bucket long, part int, buckets int, packed binary")
    partial = (packed.repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(_earlier_windows, place + "windows int"))
    repeats = (copies.union(partial).groupBy("doc_id", "text_key")
               .agg(F.collect_list(F.struct("word", "windows")).alias("repeats")))
    return texts.join(repeats, ["doc_id", "text_key"], "left").mapInArrow(
        _without_passages, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document before and after passages of earlier documents are removed."""
    out = remove_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
