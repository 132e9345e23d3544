"""Byte-level BPE tokens of whole texts, and texts from tokens.

Merging byte pairs by rank is quadratic in the length of a match. The same tokens come out of a
search from left to right: take the longest token that starts at a place, and step back to a
shorter one whenever it can't follow the token before it. Two tokens can follow each other when
merging their bytes by rank gives back exactly those two; the answers are remembered. A place from
which no token leads on is never entered again, so the work grows with the length.

Tokens are looked up in the tree of an Aho-Corasick automaton. It works on characters, so bytes
stand as Latin-1 characters there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.text_batches import Chunk, binaries, chunks, row_of, spans
from leakguard.sources.tables import read_table

#: Contractions, then letters, digits or marks with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matches of the split pattern, and pairs of tokens, that a Python worker remembers.
REMEMBERED = 100_000
NEVER = 1 << 62
#: Bytes of texts whose different words are encoded together.
CHUNK_BYTES = 2 << 20

NO_SPACE = np.ones(256, bool)
NO_SPACE[0x20] = False


class BytePairs:
    """The tokens of one rank file, as strings with a Latin-1 character for each byte."""

    def __init__(self, path: str):
        import ahocorasick
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in map(bytes.split, lines)}
        self.longest_token = max(map(len, self.ranks))
        self.tree = ahocorasick.Automaton()
        for token in self.ranks:
            self.tree.add_word(token, token)
        self.tree.make_automaton()
        self.start_of = lru_cache(maxsize=REMEMBERED // 4)(self._start_of)
        self.stages = lru_cache(maxsize=REMEMBERED // 20)(self._stages)
        self.can_follow = lru_cache(maxsize=REMEMBERED)(self._can_follow)

    def _start_of(self, text: str) -> str | None:
        """The longest token that a short text starts with."""
        return next((text[:n] for n in range(len(text), 0, -1) if text[:n] in self.ranks), None)

    def _stages(self, token: str) -> tuple[list, list]:
        """What stands at the left and at the right end of a token while its bytes are merged,
        each with the rank of the merge that ends it."""
        parts, left, right = list(token), [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (token, NEVER)], [*right, (token, NEVER)]

    def _can_follow(self, left: str, right: str) -> bool:
        """Whether no merge ever reaches over the border of two tokens; of equal ranks the left merges first."""
        lefts, rights = iter(self.stages(left)[1]), iter(self.stages(right)[0])
        (a, a_ends), (b, b_ends) = next(lefts), next(rights)
        while True:
            over = self.ranks.get(a + b, NEVER)
            if over < a_ends and over <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(lefts)
            else:
                b, b_ends = next(rights)

    def encode(self, match: str) -> list[int]:
        """Tokens of one match of the split pattern."""
        if match in self.ranks:
            return [self.ranks[match]]
        longest = [token for _, token in self.tree.iter_long(match)]
        right = next((i for i, pair in enumerate(zip(longest, longest[1:]), 1) if not self.can_follow(*pair)), None)
        if right is None:
            return [self.ranks[token] for token in longest]
        tokens, token, size, dead = longest[:right], longest[right], len(match), set()
        at, last = sum(map(len, tokens)), tokens[-1]
        while at < size:
            if token is None:
                ahead = match[at:at + self.longest_token]
                token = self.start_of(ahead[:self.tree.longest_prefix(ahead)])
            while token is not None:
                end = at + len(token)
                if (last is None or self.can_follow(last, token)) and end not in dead:
                    break
                token = self.start_of(token[:-1])
            if token is None:   # nothing leads on from here: shorten the token before
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                last = tokens[-1] if tokens else None
            else:
                tokens.append(token)
                at, last, token = end, token, None
        return [self.ranks[token] for token in tokens]


@lru_cache(maxsize=2)
def _encoder(path: str) -> Callable[[str], list[int]]:
    """Tokens of a text, match by match."""
    import regex
    pairs, find = BytePairs(path), regex.compile(SPLIT_PATTERN).findall
    known: dict[str, list[int]] = {}

    def tokens(match: str) -> list[int]:
        found = known.get(match)
        if found is None:
            found = pairs.encode(match.encode().decode("latin-1"))
            if len(known) < REMEMBERED:   # common words come early; forgetting the oldest would lose them in every chunk
                known[match] = found
        return found

    def encode(text: str) -> list[int]:
        if text in known:   # a match by itself
            return known[text]
        matches = find(text)
        return tokens(matches[0]) if len(matches) == 1 else list(chain.from_iterable(map(tokens, matches)))
    return encode


def token_ids(chunk: Chunk, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts one after another, and where each text starts among them.

    No match of the split pattern reaches over a single space between two other characters, so each
    different word is encoded once, with the space before it. Texts with more white space somewhere
    are encoded whole.
    """
    starts, ends, first = spans(chunk, NO_SPACE)
    row, filled = row_of(first), np.diff(first) > 0
    words = binaries(chunk.data[NO_SPACE[chunk.data]], np.concatenate([[0], np.cumsum(ends - starts)]))
    coded = words.dictionary_encode()
    numbers = np.asarray(coded.indices).astype(np.int64)
    texts = coded.dictionary.cast(pa.string()).to_pylist()
    loose = np.array([word[0].isspace() or word[-1].isspace() for word in texts], bool)
    whole = np.bincount(row, loose[numbers], len(chunk)) > 0
    whole |= np.diff(chunk.offsets) != np.bincount(row, ends - starts, len(chunk)) + np.diff(first) - filled

    texts = [" " + word for word in texts]
    heads = first[:-1][filled]   # no space stands before these
    numbers[heads] = len(texts) + np.arange(len(heads))
    texts += words.take(pa.array(heads)).cast(pa.string()).to_pylist()
    parts = np.split(numbers, first[1:-1])
    for i in np.flatnonzero(whole):
        parts[i] = np.array([len(texts)])
        texts.append(chunk.text(i).decode())
    tokens = list(map(_encoder(ranks), texts))
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    tokens = np.fromiter(chain.from_iterable(tokens), np.uint32, sizes.sum())

    numbers = np.concatenate(parts)
    upto = np.concatenate([[0], np.cumsum(sizes[numbers])])
    begin = (np.cumsum(sizes) - sizes)[numbers] - upto[:-1]
    return (tokens[np.repeat(begin, sizes[numbers]) + np.arange(upto[-1])],
            upto[np.cumsum([0, *map(len, parts)])])


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    with open(path, "rb") as lines:
        ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return pa.array([token for _, token in ranks], pa.large_binary())


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``ids``, the tokens of the whole text as
    little-endian 32-bit numbers end to end.

    ``ranks`` is the path of a rank file (base64 token and rank on each line) that every executor
    can read; ranks count from 0 without gaps. A null or empty text has no tokens. Strings that
    look like special tokens are plain text. Repeated rows are encoded each, a null doc_id stays
    null, and an empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=CHUNK_BYTES):
            tokens, offsets = token_ids(chunk, ranks)
            ids = binaries(tokens.astype("<u4").view(np.uint8), 4 * offsets)
            yield pa.RecordBatch.from_arrays([chunk.rows.column("doc_id"), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its column ``ids`` stands for; null is empty.

    The bytes are UTF-8 when the ids are those of a whole text. An id beyond the file is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "ids"):
            text = _token_bytes(ranks).take(pa.array(chunk.data.view("<u4")))
            _, where, content = text.buffers()
            ends = np.frombuffer(where, np.int64)[:len(text) + 1] if len(text) else np.zeros(1, np.int64)
            data = np.frombuffer(content, np.uint8) if len(text) else np.zeros(0, np.uint8)
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns, binaries(data, ends[chunk.offsets // 4])],
                                             [*chunk.rows.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents"), rank_file())
    return decode_ids(encoded, rank_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
