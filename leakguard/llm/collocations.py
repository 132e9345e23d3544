"""Phrases whose words occur together far more often than apart.

Each word of a text starts one window: itself and up to three words after it. Every phrase of up to
four words is the beginning of some windows, so in the order of the windows its occurrences stand
side by side, and one pass over them counts phrases of all lengths. Tasks sort and merge the windows
of many texts at a time and cut the result into ranges of that order, each of which is merged by
one later task. The few phrases that reach over the ends of a range are added up afterwards.

What remains are the frequent phrases. Merge joins bring them together with their beginnings (in
the order of first words) and with their ends (in the order of last words).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakguard.llm.storage import stored
from leakguard.llm.text_batches import LOWER, binaries, chunks, row_of, spans, whole_groups
from leakguard.sources.tables import read_table

WINDOW_WORDS = 4
LEAST_COUNT = 30
TOP_PHRASES = 2_000
#: Bytes of texts that a task sorts at a time, and of those whose windows make up one range.
SORTED_BYTES, RANGE_BYTES = 4 << 20, 4 << 20
#: Each range has a task of its own up to this number.
MOST_TASKS = 20_000
#: The share of texts, and of their windows, that decide where ranges are cut. It changes no result.
CUT_TEXTS, CUT_WINDOWS = 0.1, 1 / 50

BREAKS, WORDS, PACKED_WORDS = np.zeros(256, bool), np.ones(256, bool), np.ones(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORDS[BREAKS], WORDS[[0x20, 0x09]], PACKED_WORDS[[0x20, 0x0A]] = False, False, False


def _sorted_codes(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order and each word's number there, from 1."""
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    number = np.zeros(len(order), np.int64)
    number[np.asarray(order)] = np.arange(1, len(order) + 1)
    return coded.dictionary.take(order), number[np.asarray(coded.indices)]


def _compact(data: np.ndarray, members: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return binaries(data[members[data]], np.concatenate([[0], np.cumsum(ends - starts)]))


def _changes(columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before."""
    new = np.ones(columns.shape[1], bool)
    new[1:] = (columns[:, 1:] != columns[:, :-1]).any(0)
    return new


def _windows(chunk):
    """Distinct windows of a chunk in order: languages, words, rows of (language, up to four word numbers), counts."""
    data = LOWER[chunk.data]
    starts, ends, first = spans(type(chunk)(chunk.rows, data, chunk.offsets), WORDS)
    row, breaks = row_of(first), np.concatenate([[0], np.cumsum(BREAKS[data])])
    names, language = _sorted_codes(chunk.rows.column("lang").cast(pa.binary()))
    words, number = _sorted_codes(_compact(data, WORDS, starts, ends))
    grid = np.zeros((WINDOW_WORDS + 1, len(starts)), np.int64)
    grid[0], grid[1] = language[row], number
    whole = np.ones(len(starts), bool)
    for k in range(1, WINDOW_WORDS):
        n = max(0, len(starts) - k)
        whole[n:] = False
        whole[:n] &= (row[k:] == row[:n]) & (breaks[starts[k:]] == breaks[ends[:n]])
        grid[k + 1, :n] = np.where(whole[:n], number[k:], 0)
    grid = grid[:, np.lexsort(_keys(grid, len(words))[::-1])]
    heads = np.flatnonzero(_changes(grid))
    return names, words, grid[:, heads], np.diff(np.append(heads, grid.shape[1]))


def _keys(grid: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that order windows as their five columns do."""
    base = words + 1
    return (grid[0] * base + grid[1]) * base + grid[2], grid[3] * base + grid[4]


def _cut(grid: np.ndarray, names: list[bytes], words: list[bytes], borders: list[tuple]) -> np.ndarray:
    """The first window at or after each border, which is a language and words."""
    wanted = np.zeros((WINDOW_WORDS + 1, len(borders)), np.int64)
    for i, border in enumerate(borders):
        for k, text in enumerate(border):
            known = words if k else names
            wanted[k, i] = at = bisect_left(known, text) + 1
            if at > len(known) or known[at - 1] != text:
                break
    high, low = _keys(grid, len(words) + 1)
    want_high, want_low = _keys(wanted, len(words) + 1)
    a, b = np.searchsorted(high, want_high, "left"), np.searchsorted(high, want_high, "right")
    return np.array([i + np.searchsorted(low[i:j], x) for i, j, x in zip(a, b, want_low)], np.int64)


def _sorted_runs(borders: list[tuple]):
    """Batches of texts to rows of lang, range, phrases (a line for each window) and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=SORTED_BYTES):
            names, words, grid, counts = _windows(chunk)
            if not len(counts):
                continue
            cuts = _cut(grid, names.to_pylist(), words.to_pylist(), borders)
            heads = np.unique(np.concatenate([cuts[cuts < len(counts)], np.flatnonzero(_changes(grid[:1]))]))
            used = grid[1:] > 0
            last = used & ~np.vstack([used[1:], np.zeros(len(counts), bool)])
            ended = pa.concat_arrays([pc.binary_join_element_wise(words, b"", end) for end in (b" ", b"\n")])
            lines = ended.cast(pa.large_binary()).take(pa.array((grid[1:] - 1 + last * len(words)).T[used.T]))
            at = np.frombuffer(lines.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(used.sum(0))])]
            ends = np.append(heads, len(counts))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(grid[0, heads] - 1)).cast(pa.string()),
                 pa.array(np.searchsorted(cuts, heads, "right").astype(np.int32)),
                 binaries(np.frombuffer(lines.buffers()[2], np.uint8), at[ends]),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(counts.astype(np.int32)))],
                ["lang", "range", "phrases", "counts"])
    return run


def _merged_runs(least: int):
    """All runs of a range to its phrases that are frequent or reach its ends: lang, phrase, n_words, n."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "range"):
            for lang in pc.unique(group.column("lang")):
                rows = group.filter(pc.equal(group.column("lang"), lang))
                (chunk,) = chunks(iter([rows]), "phrases", 1 << 62)
                starts, ends, _ = spans(chunk, PACKED_WORDS)
                words, number = _sorted_codes(_compact(chunk.data, PACKED_WORDS, starts, ends))
                last = chunk.data[ends] == 0x0A
                window = np.cumsum(last) - last
                heads = np.flatnonzero(np.append(True, last[:-1]))
                grid = np.zeros((WINDOW_WORDS + 1, len(heads)), np.int64)
                grid[np.arange(len(starts)) - heads[window] + 1, window] = number
                order = np.lexsort(_keys(grid, len(words))[::-1])
                grid, counts = grid[:, order], np.asarray(rows.column("counts").flatten()).astype(np.int64)[order]
                words = words.cast(pa.string()).to_pylist()
                found = []
                for k in range(WINDOW_WORDS + 1):
                    first = np.flatnonzero(_changes(grid[:k + 1]))
                    n = np.add.reduceat(counts, first)
                    keep = n >= least
                    keep[[0, -1]] = True
                    keep &= (grid[k, first] > 0) | (k == 0)
                    found += [(" ".join([words[c - 1] for c in codes]), k, total)
                              for codes, total in zip(grid[1:k + 1, first[keep]].T.tolist(), n[keep].tolist())]
                phrase, size, total = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(phrase, pa.string()),
                     pa.array(size, pa.int32()), pa.array(total, pa.int64())], ["lang", "phrase", "n_words", "n"])
    return merge


def _some_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit=SORTED_BYTES):
        names, words, grid, _ = _windows(chunk)
        grid = grid[:, ::round(1 / CUT_WINDOWS)]
        words = words.cast(pa.string()).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(grid[0] - 1)).cast(pa.string()),
             pa.array([" ".join([words[c - 1][:40] for c in codes if c]) for codes in grid[1:].T.tolist()], pa.string())],
            ["lang", "phrase"])


def _range_borders(texts: DataFrame) -> list[tuple]:
    """Where to cut the order of all windows into ranges that ``RANGE_BYTES`` of texts fill.

    There is one border, of at most some 200 bytes, for every range.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil(size / RANGE_BYTES)
    if ranges < 2:
        return []
    some = texts.sample(CUT_TEXTS, 1).mapInArrow(_some_windows, "lang string, phrase string").distinct()
    lowest = (some.repartitionByRange(ranges, "lang", "phrase").groupBy(F.spark_partition_id())
              .agg(F.min(F.struct("lang", "phrase")).alias("low")).select("low.*"))
    return sorted((r["lang"].encode(), *r["phrase"].encode().split(b" ")) for r in lowest.collect())[1:]


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to four words that occur ``least`` times or more in the texts of a language:
    lang, phrase, n_words and n. A row with no words gives the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    borders = _range_borders(texts)
    runs = texts.mapInArrow(_sorted_runs(borders), "lang string, range int, phrases binary, counts array<int>")
    tasks = min(len(borders) + 1, MOST_TASKS)
    parts = runs.repartitionById(tasks, F.col("range") % tasks).sortWithinPartitions("range").mapInArrow(
        _merged_runs(least), "lang string, phrase string, n_words int, n long")
    return (parts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("n_words") == 0)))


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how closely their words belong together.

    A-Z are lower-cased, marks and line ends part phrases, and spaces and tabs part words. A phrase
    that occurs a times is cut into two parts that occur l and r times; its score is
    floor(2000000 * a / (l + r)) for the cut with the lowest score, so 1000000 means that neither
    part occurs alone. A phrase is left out when one longer phrase covers 80 % of its occurrences.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. A null text is empty, a
    null language counts as ``und``, repeated rows count each, and an empty table gives an empty result.
    """
    phrases = stored(frequent_phrases(docs, least), "phrases")
    whole = phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    cuts = whole.select("*", F.explode(F.expr("sequence(1, n_words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("begin"),
        F.expr("substring_index(phrase, ' ', k - n_words)").alias("end"))
    begins = phrases.select("lang", F.col("phrase").alias("begin"), F.col("n").alias("l")).hint("merge")
    ends = phrases.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r")).hint("merge")
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)").alias("score")
    scored = (cuts.join(begins, ["lang", "begin"]).join(ends, ["lang", "end"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")))

    # A phrase inside one that is two words longer is also inside one between them, which is as frequent or more.
    inner = F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)"))
    longer = (whole.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("covered"))
              .groupBy("lang", "phrase").agg(F.max("covered").alias("covered")))
    own = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        "covered is null or cast(covered as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * 80")

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))   # the best of each part first, so no task sorts a whole language
    best = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("n_words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                            "n", "cut.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The closest phrases of each language in ``documents``."""
    return find_collocations(read_table(spark, folder, "documents"))
