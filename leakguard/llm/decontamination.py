"""Search of a training corpus for passages of benchmark items.

The corpus is stored once as a positional inverted index, sharded by document: each
segment lists the places of every word in its documents. A benchmark window is looked
up from its rarest word on: the places of each further word, shifted by its offset in
the window, are intersected with what is left. The same lists answer exact phrases and
near ones, whose words may stand a few places off.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.storage import stored
from leakguard.llm.text_batches import LOWER, WORD_BYTES, binaries, chunks, span_hashes, spans
from leakguard.sources.tables import read_table

WINDOW_WORDS = 13
SLOP = 2
SEGMENT_BYTES = 2 << 20
ROW_GROUP_BYTES = 16 << 20
#: Benchmark text that one search holds in memory; more is searched in blocks.
BLOCK_CHARS = 1_000_000
INDEX = ("segment string, doc_ids array<long>, first_word binary, terms binary, begins binary, "
         "places binary")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit=SEGMENT_BYTES):
        starts, ends, first = spans(chunk, WORD_BYTES)
        words = span_hashes(LOWER[chunk.data], starts, ends)
        places = np.argsort(words, kind="stable").astype(np.uint32)
        ordered = words[places]
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        blob = lambda x, kind: pa.array([x.astype(kind).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([chunk.rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             blob(first, np.uint32), blob(ordered[begins], np.uint64),
             blob(np.append(begins, len(words)), np.uint32), blob(places, np.uint32)],
            ["segment", "doc_ids", "first_word", "terms", "begins", "places"])


def positional_index(docs: DataFrame) -> DataFrame:
    """Store the places of every word of ``docs`` as segments of about 2 MB of text."""
    return stored(docs.select("doc_id", "text").mapInArrow(_index, INDEX), "word-index", ROW_GROUP_BYTES)


def _numbers(row: dict, name: str, kind) -> np.ndarray:
    return np.frombuffer(row[name], kind)


def _find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each wanted term in the sorted terms, and whether it is there."""
    rank = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
    return rank, terms[rank] == wanted if len(terms) else np.zeros(len(wanted), bool)


def windows_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the texts: text number, words (rows padded with 0) and length of each."""
    owner, words, lengths = [np.zeros(0, int)], [np.zeros((0, WINDOW_WORDS), np.uint64)], [np.zeros(0, int)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    done = 0
    for chunk in chunks(iter([batch])):
        starts, ends, first = spans(chunk, WORD_BYTES)
        hashed = span_hashes(LOWER[chunk.data], starts, ends)
        for i in range(len(chunk)):
            own = hashed[first[i]:first[i + 1]]
            if len(own):
                size = min(len(own), WINDOW_WORDS)
                cut = np.zeros((len(own) - size + 1, WINDOW_WORDS), np.uint64)
                cut[:, :size] = np.lib.stride_tricks.sliding_window_view(own, size)
                owner.append(np.full(len(cut), done + i))
                words.append(cut)
                lengths.append(np.full(len(cut), size))
        done += len(chunk)
    return np.concatenate(owner), np.concatenate(words), np.concatenate(lengths)


def _counts(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the sorted vocabulary occurs in the whole index."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                begins = _numbers(row, "begins", np.uint32).astype(np.int64)
                rank, there = _find(_numbers(row, "terms", np.uint64), shared.value)
                total[there] += (begins[rank[there] + 1] - begins[rank[there]])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    rows = (index.select("terms", "begins").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(len(vocabulary), np.int64)
    for term, n in rows:
        out[term] = n
    return out


def match_windows(terms, begins, places, first, words, lengths, order, slop: int):
    """All places where windows stand in one segment: window, first word, whether it is exact.

    ``order`` lists each window's words from the rarest on. Further words may stand up to
    ``slop`` places off where the rarest word puts them.
    """
    none = np.zeros(0, np.int64)
    alive = np.arange(len(words))
    for j in range(WINDOW_WORDS):   # the segment must hold every word
        at = order[alive, j]
        _, there = _find(terms, words[alive, at])
        alive = alive[there | (at >= lengths[alive])]
    if not len(alive):
        return none, none, none.astype(bool)
    posting = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(begins)) << 32 | places
    ranks = np.searchsorted(terms, words)
    rare = ranks[alive, order[alive, 0]]
    count = begins[rare + 1] - begins[rare]
    window = np.repeat(alive, count)
    at = np.repeat(begins[rare] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    start = places[at].astype(np.int64) - order[window, 0]
    row = np.searchsorted(first, start, "right") - 1
    inside = (start >= 0) & (start + lengths[window] <= first[np.minimum(row + 1, len(first) - 1)])
    window, start = window[inside], start[inside]
    exact = np.ones(len(window), bool)
    for j in range(1, WINDOW_WORDS):
        offset = order[window, j]
        unused = offset >= lengths[window]
        expected = (ranks[window, offset].astype(np.int64) << 32) + start + offset
        near = np.minimum(np.searchsorted(posting, expected - slop), len(posting) - 1)
        there = np.abs(posting[near] - expected) <= slop
        hit = posting[np.minimum(np.searchsorted(posting, expected), len(posting) - 1)] == expected
        keep = there | unused
        window, start, exact = window[keep], start[keep], (exact & (hit | unused))[keep]
    return window, start, exact


def _search(index: DataFrame, items: list, slop: int) -> DataFrame:
    owner, words, lengths = windows_of([item["text"] for item in items])
    vocabulary = np.unique(words[np.arange(WINDOW_WORDS) < lengths[:, None]])
    counts = _counts(index, vocabulary)
    rarity = np.where(np.arange(WINDOW_WORDS) < lengths[:, None],
                      counts[np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))]
                      if len(vocabulary) else 0, np.iinfo(np.int64).max)
    names = np.array([item["item_id"] for item in items], object)
    shared = index.sparkSession.sparkContext.broadcast(
        (owner, words, lengths, np.argsort(rarity, axis=1, kind="stable"), names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, words, lengths, order, names = shared.value
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                first = _numbers(row, "first_word", np.uint32).astype(np.int64)
                window, start, exact = match_windows(
                    _numbers(row, "terms", np.uint64), _numbers(row, "begins", np.uint32).astype(np.int64),
                    _numbers(row, "places", np.uint32), first, words, lengths, order, slop)
                at = np.searchsorted(first, start, "right") - 1
                found = [{"row": i, "doc_id": d, "n_words": int(n), "runs": [], "items": [], "near_items": []}
                         for i, (d, n) in enumerate(zip(row["doc_ids"], np.diff(first)))]
                for i in np.unique(at):
                    own, sure = at == i, (at == i) & exact
                    ids = lambda some: sorted({x for x in names[owner[window[some]]] if x is not None})
                    runs = np.unique(np.stack([start[sure], start[sure] + lengths[window[sure]]], 1) - first[i], axis=0)
                    found[i] |= {"items": ids(sure), "near_items": ids(own),
                                 "runs": [{"from": int(a), "to": int(b)} for a, b in runs]}
                yield pa.RecordBatch.from_pylist(
                    [{"segment": row["segment"]} | x for x in found], schema=pa.schema([
                        ("segment", pa.string()), ("row", pa.int64()), ("doc_id", pa.int64()),
                        ("n_words", pa.int64()),
                        ("runs", pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
                        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))]))

    return index.mapInArrow(search, "segment string, row long, doc_id long, n_words long, "
                            "runs array<struct<from:long,to:long>>, items array<string>, near_items array<string>")


def find_passages(docs: DataFrame, benchmark: DataFrame, slop: int = SLOP) -> DataFrame:
    """Find where windows of 13 words of benchmark items occur in documents.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased. An item of
    fewer words is one window; null or wordless texts have none. Returns one row per input row:
    doc_id, n_words, runs (word ranges of exact matches), n_hit (words inside them), items (ids of
    items that match exactly, sorted as strings) and near_items (also those whose words stand up to
    ``slop`` places off). Equal item ids count once; matches of items without an id count as hits
    but are not listed. An empty table on either side gives no matches.
    """
    index = positional_index(docs)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        part = _search(index, numbered.where(F.col("block") == block).collect(), slop)
        found = part if found is None else found.unionByName(part)

    merged = found.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
          for c in ("runs", "items", "near_items")])
    covered = F.aggregate("runs", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda s, r: F.struct(
                              (s["n"] + F.greatest(F.lit(0), r["to"] - F.greatest(s["end"], r["from"]))).alias("n"),
                              F.greatest(s["end"], r["to"]).alias("end")), lambda s: s["n"])
    return merged.select("doc_id", "n_words", "runs", covered.alias("n_hit"), "items", "near_items")


def is_contaminated() -> Column:
    """At least a twentieth of the document's words come from benchmark items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document shares with benchmark items, and whether that contaminates it."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
