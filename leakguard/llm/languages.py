"""Language of mixed texts, word by word.

Scripts narrow the candidates of each word. Letter trigrams then score the word in
each candidate language, and a Viterbi pass with a penalty for every switch labels
spans of the text, so a foreign name does not split a sentence but a foreign
paragraph does.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.quality import held_out
from leakguard.llm.text_batches import chunks
from leakguard.sources.tables import read_table

TRIGRAM_BITS = 15
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
#: Ends of the code point ranges of scripts; a letter's script is the range it falls in.
SCRIPT_ENDS = [0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0E00, 0x0E80, 0x1100,
               0x1200, 0x3040, 0x3100, 0xAC00, 0xD7B0]
#: A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """2 for each code point that is a letter, 1 for a mark on one, else 0."""
    return np.array(["_ML".index(c) if (c := unicodedata.category(chr(i))[0]) in "ML" else 0
                     for i in range(0x110000)], np.int8)


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each letter: its place, the bucket of the trigram around it, and its script."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _letters()[points]
    is_letter = kind > 0 if (kind == 2).any() else np.zeros(len(kind), bool)
    padded = np.zeros(len(points) + 2, np.uint64)
    padded[1:-1] = np.where(is_letter, points, 0)
    at = np.flatnonzero(is_letter)
    hashed = (padded[at] * np.uint64(0x9E3779B97F4A7C15) + padded[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
              + padded[at + 2] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xD6E8FEB86659FD93)
    return at, (hashed >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64), np.searchsorted(SCRIPT_ENDS, points[at], "right")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts by language of all texts of a task."""
    width = (1 << TRIGRAM_BITS) + len(SCRIPT_ENDS) + 1
    counts: dict[str, np.ndarray] = {}
    for chunk in chunks(batches):
        langs = chunk.rows.column("lang").to_pylist()
        for i, lang in enumerate(langs):
            _, grams, scripts = _trigrams(chunk.text(i).decode().lower())
            own = counts.setdefault(lang, np.zeros(width, np.int64))
            own += np.bincount(np.concatenate([grams, scripts + (1 << TRIGRAM_BITS)]), minlength=width)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                                         ["lang", "item", "n"])


class LanguageModel:
    """Log probabilities of trigrams by language, and the scripts each language uses."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        size = 1 << TRIGRAM_BITS
        counts = np.zeros((size + len(SCRIPT_ENDS) + 1, max(1, len(self.languages))))
        for lang, item, n in rows:
            counts[item, self.languages.index(lang)] = n
        grams = counts[:size] + 0.1
        self.scores = np.log(grams / grams.sum(axis=0)).astype(np.float32)
        scripts = counts[size:]
        self.uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every text with a ``lang``; only the fixed-size count table reaches the driver."""
    rows = (docs.where("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(_count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")))
    return LanguageModel([tuple(r) for r in rows.collect()])


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label of each word; row i holds the words ``first[i]:first[i + 1]``.

    All rows advance together, one word at a time.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    number = np.min_scalar_type(scores.shape[1])   # the narrowest type that holds every label
    came = np.zeros(scores.shape, number)
    stay = np.arange(scores.shape[1], dtype=number)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, now = begins[:n] + t, total[:n]
        if t:
            best = now.argmax(axis=1)
            switched = now[np.arange(n), best][:, None] - penalty
            came[at] = np.where(now >= switched, stay, best[:, None])
            now[:] = np.maximum(now, switched)
        now += scores[at]
    labels = np.zeros(len(scores), number)
    current = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begins[:n] + t
        labels[at] = current[:n]
        current[:n] = came[at, current[:n]]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label spans of every whole text with the model's languages.

    Returns doc_id, lang_pred (the language of most letters), score (its share of them) and spans
    (start, end in code points, lang), one row per input row. Texts without a letter, null ones too,
    are ``und`` with score 0 and no span; so are all texts if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for chunk in chunks(batches):
            firsts, scores, sizes, edges = [0], [], [], []
            for i in range(len(chunk)):
                at, grams, scripts = _trigrams(chunk.text(i).decode().lower())
                heads = np.flatnonzero(np.append(True, np.diff(at) > 1)) if len(at) and model.languages else at[:0]
                if len(heads):
                    words = np.add.reduceat(model.scores[grams], heads)
                    known = model.uses[scripts[heads]]
                    words[~known & known.any(axis=1)[:, None]] -= 1000
                    scores.append(words)
                    sizes.append(np.diff(np.append(heads, len(at))))
                    edges.append(np.stack([at[heads], at[np.append(heads[1:], len(at)) - 1] + 1]))
                firsts.append(firsts[-1] + len(heads))
            first = np.array(firsts)
            out = [{"lang_pred": UNKNOWN, "score": 0.0, "spans": []} for _ in range(len(chunk))]
            if scores:
                labels, sizes, edges = viterbi(np.concatenate(scores), first), np.concatenate(sizes), np.concatenate(edges, 1)
                for i in np.flatnonzero(np.diff(first)):
                    own = labels[first[i]:first[i + 1]]
                    share = np.bincount(own, sizes[first[i]:first[i + 1]])
                    cuts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) + first[i]
                    ends = np.append(cuts[1:], first[i + 1]) - 1
                    out[i] = {"lang_pred": model.languages[share.argmax()], "score": float(share.max() / share.sum()),
                              "spans": [{"start": int(edges[0, a]), "end": int(edges[1, b]), "lang": model.languages[labels[a]]}
                                        for a, b in zip(cuts, ends)]}
            rows = pa.RecordBatch.from_pylist(out, pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), (
                "spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))]))
            yield pa.RecordBatch.from_arrays([chunk.rows.column("doc_id"), *rows.columns], ["doc_id", *rows.schema.names])

    return docs.select("doc_id", "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return label_languages(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")
