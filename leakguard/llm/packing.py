"""Packing of tokenised documents into training windows of equal length.

Documents longer than a window fill whole windows first. The rest is spread by
Karmarkar-Karp differencing: partial partitions over all windows are merged with
their loads in opposite order, the most uneven first, so the windows end up nearly
equal. When the fullest window exceeds its capacity, one more window is used.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from leakguard.llm.text_batches import LOWER, Chunk, chunks
from leakguard.sources.tables import read_table

WINDOW_TOKENS = 4096
END_ID = 2
#: Windows balanced together; a task holds this many at a time.
BATCH_WINDOWS = 128
#: Words whose ids a Python worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000

ASCII_LETTERS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
ASCII_LETTERS[0x61:0x7B] = True
MARKS[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True


class _Vocabulary(dict):
    """Word numbers with the ids of each word; new words are numbered as they are looked up."""

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.model, self.fresh = Tokenizer.from_file(tokenizer), []
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.sizes, self.ids = self.sizes[:0], self.ids[:0]
        out = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        new = [e.ids for e in self.model.encode_batch_fast([w.decode() for w in self.fresh],
                                                           add_special_tokens=False)]
        self.sizes = np.append(self.sizes, np.fromiter(map(len, new), np.int64, len(new)))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(new), np.uint32))
        self.fresh = []
        return out


_vocabulary = lru_cache(maxsize=2)(_Vocabulary)


def _parted(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The chunk in lower case with a space wherever a letter meets a mark, and its offsets.

    The tokenizer parts words there too, except at apostrophes and in special tokens such as
    ``<|name|>``, which stay whole.
    """
    data = LOWER[chunk.data]
    letter, mark = ASCII_LETTERS[data], MARKS[data]
    gap = np.zeros(len(data), np.int64)   # a space goes before these bytes
    gap[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    for row in np.unique(np.searchsorted(chunk.offsets, special, "right") - 1):
        gap[chunk.offsets[row]:chunk.offsets[row + 1]] = 0
        data[chunk.offsets[row]:chunk.offsets[row + 1]] = chunk.data[chunk.offsets[row]:chunk.offsets[row + 1]]
    moved = np.cumsum(gap)
    out = np.full(len(data) + (int(moved[-1]) if len(data) else 0), 32, np.uint8)
    out[np.arange(len(data)) + moved] = data
    return out, chunk.offsets + np.concatenate([[0], moved])[chunk.offsets]


def token_ids(chunk: Chunk, tokenizer: str) -> list[np.ndarray]:
    """Ids of each whole text and the end id.

    The tokenizer drops white space and never joins across it, so each run without white space
    is encoded once and looked up after that.
    """
    known = _vocabulary(tokenizer)
    data, offsets = _parted(chunk)
    texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
    numbers = known.numbers(list(chain.from_iterable(texts)))
    n = known.sizes[numbers]
    begins = np.cumsum(known.sizes) - known.sizes
    ids = known.ids[np.repeat(begins[numbers] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum([0, *map(len, texts)])]
    return [np.append(ids[a:b], np.uint32(END_ID)) for a, b in zip(ends[:-1], ends[1:])]


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """Window of each piece, by multiway differencing."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    loads = {}
    parts: list[tuple | None] = [None] * len(sizes)
    heap = []
    for i, size in enumerate(sizes):
        loads[i] = np.zeros(windows, np.int64)
        loads[i][0] = size
        heap.append((-size, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = loads.pop(a) + loads.pop(b)[::-1]
        order = np.argsort(-joined, kind="stable")
        joined = joined[order]
        loads[len(parts)] = joined
        heapq.heappush(heap, (int(joined[-1] - joined[0]), len(parts)))
        parts.append((a, b, order.astype(np.int32)))
    place = {len(parts) - 1: np.arange(windows)}
    out = np.zeros(len(sizes), np.int64)
    for part in range(len(parts) - 1, -1, -1):
        own = place.pop(part)
        if parts[part] is None:
            out[part] = own[0]
        else:
            a, b, order = parts[part]
            before = np.empty(windows, np.int64)
            before[order] = own
            place[a], place[b] = before, before[::-1]
    return out


def assign_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """Near-equal windows of at most ``capacity`` for pieces that each fit one."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        chosen = balance(sizes, windows)
        fullest = int(np.bincount(chosen, sizes).max())
        if fullest <= capacity:
            return chosen
        windows = max(windows + 1, windows * fullest // capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = WINDOW_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents into windows of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. Returns one row
    per piece: doc_id, start (tokens of its document before it), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id (the window), offset (place in the
    window, without gaps) and, if asked for, token_ids. A null or empty text is its end id alone;
    a null doc_id stays null. Equal rows are packed each. Windows are numbered by task.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting, total = [], 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            ids = [p[7] for p in pieces]
            arrays = [pa.array(column, pa.int64()) for column in list(zip(*pieces))[:7]]
            if with_ids:
                flat = np.concatenate(ids).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            return pa.RecordBatch.from_arrays(arrays, columns + ["token_ids"] * with_ids)

        def spread() -> pa.RecordBatch:
            nonlocal sequence, waiting, total
            chosen = assign_windows([len(p[3]) for p in waiting], capacity)
            filled, out = {}, []
            for (doc, start, tokens, ids), window in zip(waiting, chosen.tolist()):
                at = filled.get(window, 0)
                out.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), tokens, sequence + window, at, ids))
                filled[window] = at + len(ids)
            sequence, waiting, total = sequence + int(chosen.max()) + 1, [], 0
            return rows(out)

        for chunk in chunks(batches):
            full = []
            for doc, ids in zip(chunk.rows.column("doc_id").to_pylist(), token_ids(chunk, tokenizer)):
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    piece = ids[start:start + capacity]
                    full.append((doc, start, capacity, zlib.crc32(piece.tobytes()), len(ids), sequence, 0, piece))
                    sequence += 1
                if whole < len(ids):
                    waiting.append((doc, whole, len(ids), ids[whole:]))
                    total += len(ids) - whole
                if total >= BATCH_WINDOWS * capacity:
                    yield spread()
            if full:
                yield rows(full)
        if waiting:
            yield spread()

    schema = ", ".join(f"{c} long" for c in columns) + ", token_ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed training windows."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), with_ids=False)
