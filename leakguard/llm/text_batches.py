"""Vectorised word, line and sequence hashing over Arrow batches of texts.

A chunk holds the bytes of several whole texts end to end with their offsets.
Hashes are polynomials taken from prefix sums, so the hash of any span costs a
subtraction and a multiplication; a final mix spreads their bits. Modulo 2**64 alone
they fail together on some long patterns of two symbols, so each hash also holds a
polynomial modulo a prime.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
PRIME = (1 << 31) - 1

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words made of digits, letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Chunk:
    """Whole texts of consecutive rows: row i is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut record batches into chunks of about ``limit`` bytes; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, where, content = texts.buffers()
        ends = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield Chunk(batch.slice(first, last - first), content[ends[first]:ends[last]],
                        ends[first:last + 1] - ends[first])
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    def table(b: int) -> np.ndarray:
        out = np.full(1 << bits, b, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(base), table(pow(base, -1, 1 << 64))


@lru_cache(maxsize=8)
def _prime_powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    def table(b: int) -> np.ndarray:
        out = np.ones(1 << bits, np.uint32)
        for k in range(bits):
            out[1 << k:2 << k] = out[:1 << k] * np.uint64(pow(b, 1 << k, PRIME)) % np.uint64(PRIME)
        return out
    return table(base % PRIME), table(pow(base, -1, PRIME))


def _slice_hashes(values: np.ndarray, residues: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  base: int) -> np.ndarray:
    """Hashes of slices of ``values``; ``residues`` are the values modulo ``PRIME``."""
    bits, prime = max(20, len(values).bit_length()), np.uint64(PRIME)
    powers, inverse = _powers(base, bits)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
    powers, inverse = _prime_powers(base, bits)
    terms = residues * powers[:len(values)]
    folded = terms & prime   # 2**31 is 1 modulo the prime, so high bits may be added to the low ones
    terms >>= np.uint64(31)
    folded += terms
    np.cumsum(folded, out=sums[1:])
    return mix(hashes + mix((sums[ends] - sums[starts]) % prime * inverse[starts] % prime))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """64-bit hash of the bytes in each span; ``which`` picks one of two independent hashes."""
    values = data.astype(np.uint64) + np.uint64(1)
    return _slice_hashes(values, values, starts, ends, BASES[which])


def spans(chunk: Chunk, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of member bytes inside each row: starts, ends and the first run of each row."""
    inside = members[chunk.data]
    edges = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(inside))]
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by its first word."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for j in range(length):
        out = out * np.uint64(BASES[1]) + words[j:j + count]
    return mix(out)


def run_hashes(words: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each run of ``length[i]`` consecutive word hashes that starts at ``at[i]``."""
    return _slice_hashes(words, words % np.uint64(PRIME), at, at + length, BASES[0])


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, from the first item of each row and the end of the last."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values cut from one byte array at ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(np.ascontiguousarray(data))])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that no key is cut between two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.asarray(batch.column(key))
        before = np.asarray(waiting[-1].column(key))[-1:] if waiting else values[:1]
        cuts = np.flatnonzero(np.diff(values, prepend=before))
        if len(cuts):
            head = pa.concat_batches([*waiting, batch.slice(0, cuts[-1])])
            if head.num_rows:
                yield head
            waiting, batch = [], batch.slice(cuts[-1])
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)
