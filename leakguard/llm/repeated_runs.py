"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with period q (words q apart are equal) that holds at least two periods
and can't be extended. Every run of period q holds a place i on the grid 0, q, 2q, ... such that i
and i + q both lie in it. So for each period only the grid is looked at, which takes n log n places
in all, and a run's ends come from the longest common extensions of i and i + q to both sides.

A common extension mostly ends within a few words, which are compared. For the rest, only the
suffixes that start at a difference cover (a sixth of all) are sorted: any two places reach sorted
suffixes after the same few words, and what those share is the least of the lengths shared by
neighbours between them, looked up in a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leakguard.llm.text_batches import SPACES, binaries, chunks, row_of, spans

#: Every difference modulo 31 is one between two of these numbers.
COVER, COVER_WORDS = np.array([1, 5, 11, 24, 25, 27]), 31
LEAST_WORDS = 12
#: Grid places looked at together.
BLOCK_PLACES = 1 << 21


def _steps_to_cover() -> np.ndarray:
    """For two places modulo 31, the words after which both are in the cover."""
    reached = np.isin((np.arange(COVER_WORDS)[:, None] + np.arange(COVER_WORDS)) % COVER_WORDS, COVER)
    return (reached[:, None] & reached[None]).argmax(2)


STEPS = _steps_to_cover()


class CommonExtensions:
    """How many words two places of ``words`` have in common from there on.

    ``words`` holds numbers; each text in it ends with a number that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared = STEPS[a % COVER_WORDS, b % COVER_WORDS]
        open_, differ = np.flatnonzero(shared), np.zeros(len(a), bool)
        for step in range(COVER_WORDS):
            open_ = open_[shared[open_] > step]
            same = self.words[a[open_] + step] == self.words[b[open_] + step]
            shared[open_[~same]], differ[open_[~same]] = step, True
            open_ = open_[same]
        rest = np.flatnonzero(~differ)
        if len(rest):
            shared[rest] += self._sorted_share(a[rest] + shared[rest], b[rest] + shared[rest])
        return shared

    @cached_property
    def _samples(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of each sampled suffix by its place, and the sparse table over neighbours."""
        at = np.flatnonzero(np.isin(np.arange(len(self.words)) % COVER_WORDS, COVER))
        number = np.zeros(len(self.words) + COVER_WORDS, np.int64)   # 1 + index of a sample, 0 past the end
        number[at] = np.arange(1, len(at) + 1)
        padded = np.concatenate([self.words, np.full(COVER_WORDS, -1)]).astype(np.int32)
        first = np.ascontiguousarray(padded[at[:, None] + np.arange(COVER_WORDS)])
        rank = np.unique(first.view(np.dtype((np.void, first.itemsize * COVER_WORDS)))[:, 0], return_inverse=True)[1]
        reach, ranks = [COVER_WORDS], [rank]   # equal ranks: equal words that far
        while len(rank) and rank.max() + 1 < len(rank):
            after = number[np.minimum(at + reach[-1], len(number) - 1)]
            follow = np.concatenate([[0], rank + 1])[after]
            rank = np.unique(rank * (len(rank) + 1) + follow, return_inverse=True)[1]
            reach.append(2 * reach[-1])
            ranks.append(rank)
        order = np.argsort(rank)
        a, b, shared = at[order[:-1]], at[order[1:]], np.zeros(max(0, len(at) - 1), np.int64)
        for far, rank in zip(reach[::-1], ranks[::-1]):
            i, j = number[a + shared], number[b + shared]
            shared += np.where((i > 0) & (j > 0) & (rank[i - 1] == rank[j - 1]), far, 0)
        for _ in range(COVER_WORDS):
            shared += padded[a + shared] == padded[b + shared]
        table = [shared]
        while 2 << len(table) - 1 <= len(shared):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        place = np.zeros(len(self.words), np.int64)
        place[at[order]] = np.arange(len(at))
        return place, table

    def _sorted_share(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        place, table = self._samples
        low, high = np.minimum(place[a], place[b]), np.maximum(place[a], place[b])
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            out[own] = np.minimum(table[k][low[own]], table[k][high[own] - (1 << k)])
        return out


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of every grid place i with i + period inside the text, in blocks."""
    periods = sizes // 2
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = (sizes[text] - 1) // period
    upto = np.cumsum(places)
    first = 0
    while first < len(text):
        done = upto[first] - places[first]
        last = max(first + 1, int(np.searchsorted(upto, done + BLOCK_PLACES, "right")))
        n = places[first:last]
        step = np.arange(n.sum()) - np.repeat(upto[first:last] - n - done, n)
        by = np.repeat(period[first:last], n)
        yield np.repeat(text[first:last], n), step * by, by
        first = last


def word_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of at least ``least`` words in texts given as word numbers, with the first word of each
    text: rows of text, start, length and smallest period, ordered by text, start and period."""
    sizes = np.diff(first)
    begin = first[:-1] + np.arange(1, len(sizes) + 1)   # a border stands before and after each text
    line = np.empty(len(words) + len(sizes) + 1, np.int64)
    borders = np.append(begin - 1, len(line) - 1)
    line[borders] = words.max(initial=0) + 1 + np.arange(len(borders))
    line[np.arange(len(words)) + row_of(first) + 1] = words
    ahead, back = CommonExtensions(line), CommonExtensions(line[::-1])
    found = [np.zeros((4, 0), np.int64)]
    for text, place, period in _grid(np.where(sizes >= least, sizes, 0)):
        at = begin[text] + place
        same = np.flatnonzero(line[at] == line[at + period])
        text, place, period, at = text[same], place[same], period[same], at[same]
        before = back(len(line) - at, len(line) - at - period)
        length = period + before + ahead(at, at + period)
        whole = length >= np.maximum(least, 2 * period)
        found.append(np.stack([text, place - before, length, period])[:, whole])
    runs = np.concatenate(found, axis=1)
    # A stretch also has every multiple of its smallest period.
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(0)
    runs = runs[:, new]
    return runs[:, np.lexsort((runs[3], runs[1], runs[0]))].T


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        starts, ends, first = spans(chunk, ~SPACES)
        joined = binaries(chunk.data[~SPACES[chunk.data]], np.concatenate([[0], np.cumsum(ends - starts)]))
        text, start, length, period = word_runs(np.asarray(joined.dictionary_encode().indices), first).T
        size = len(starts) + 1
        at = first[text] + start
        repeated = np.cumsum(np.bincount(at + period, minlength=size) - np.bincount(at + length, minlength=size)) > 0
        texts = []
        for i in range(len(chunk)):
            words, gone = chunk.text(i).split(), repeated[first[i]:first[i + 1]]
            texts.append(b" ".join([words[k] for k in np.flatnonzero(~gone)] if gone.any() else words))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        offsets = np.searchsorted(text, np.arange(len(chunk) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), runs),
             pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def collapse_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of each whole text and keep only the first period of each.

    Words are runs without white space, compared unchanged; a run has 12 words or more. Returns one
    row per input row: doc_id, runs (start, length and smallest period in words, by start, then
    period) and text, the words left, joined by one space. A word goes if any run holds it after its
    first period. A null or empty text has no words and no runs; repeated rows give equal results, a
    null doc_id stays null, and an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
