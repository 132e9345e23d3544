"""Detection of licence statements by ordered signature rules.

A keyword prefilter decides which of the few hundred rules run on a text. Where
detections overlap, the heavier rule wins, then the longer match, then the earlier
rule: a detection inside an accepted one is suppressed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.license_rules import PHRASES, RULES
from leakguard.llm.text_batches import LOWER, WORD_BYTES, Chunk, chunks, spans
from leakguard.sources.tables import read_table

#: Turns bytes outside words into spaces and lower-cases the rest.
TO_WORDS = np.where(WORD_BYTES, LOWER, 32).astype(np.uint8)


@lru_cache(maxsize=1)
def _rules() -> list[tuple[re.Pattern, list[tuple[str, int, re.Pattern, bool]]]]:
    """Rules by keyword: label, weight, pattern and whether overlaps leave it alone."""
    word = rb"[0-9a-z\x80-\xff]"
    by_keyword = defaultdict(list)

    def add(label: str, weight: int, expression: str, keyword: str, always: bool) -> None:
        whole = re.compile(rb"(?<= )(?:" + expression.encode() + rb")(?= )")
        by_keyword[keyword].append((label, weight, whole, always))

    for line in RULES.strip().splitlines():
        label, weight, expression = line.split(None, 2)
        add(label, int(weight), re.sub("[<>]", "", expression), re.search("<(.+)>", expression)[1], False)
    for phrase, label in PHRASES.items():
        add(label, 5, phrase, phrase.split()[0], True)
    # the literal comes first, so that the search can skip to it
    return [(re.compile(k.encode() + rb"(?<!" + word + k.encode() + rb")(?!" + word + rb")")
             if "[" not in k else re.compile(k.encode()), rules) for k, rules in by_keyword.items()]


def detections(chunk: Chunk) -> dict[int, list[tuple[int, int, str, int, bool]]]:
    """Detections in each row that has any: first word, word after the last, label, weight, always."""
    # a space after each row keeps its last word apart from the next row's first
    plain = np.insert(TO_WORDS[chunk.data], chunk.offsets[1:], 32).tobytes()
    offsets = chunk.offsets + np.arange(len(chunk) + 1)
    wanted = defaultdict(list)
    for keyword, rules in _rules():
        places = [m.start() for m in keyword.finditer(plain)]
        for row in np.unique(np.searchsorted(offsets, places, "right") - 1).tolist():
            wanted[row] += rules
    found = {}
    for row, rules in wanted.items():
        words = b" " + b" ".join(plain[offsets[row]:offsets[row + 1]].split()) + b" "
        spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
        hits = []
        for order, (label, weight, pattern, always) in enumerate(rules):
            for m in pattern.finditer(words):
                a, b = np.searchsorted(spaces, m.span()).tolist()
                hits.append((not always, -weight, a - b, order, a - 1, b, label, always))
        taken: list[tuple[int, int, str, int, bool]] = []
        starts, reach = [], []   # accepted intervals, none inside another, in order of both ends
        for _, weight, _, _, a, b, label, always in sorted(hits):
            if not always:
                at = int(np.searchsorted(starts, a, "right"))
                if at and reach[at - 1] >= b:
                    continue
                starts.insert(at, a)
                reach.insert(at, b)
                for i in range(at, len(reach)):   # reach holds the farthest end so far
                    if i and reach[i] < reach[i - 1]:
                        reach[i] = reach[i - 1]
            taken.append((a, b, label, -weight, always))
        if taken:
            found[row] = sorted(taken)
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string()),
                               ("weight", pa.int64()), ("phrase", pa.bool_())]))
    for chunk in chunks(batches):
        _, _, first = spans(chunk, WORD_BYTES)
        found = detections(chunk)
        names = ("first_word", "end_word", "label", "weight", "phrase")
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), pa.array(np.diff(first)),
             pa.array([[dict(zip(names, x)) for x in found.get(i, ())] for i in range(len(chunk))], kind)],
            ["doc_id", "n_words", "found"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence statements in every whole text.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased. Returns
    doc_id, n_words and found (first_word, end_word, label, weight from 1 to 9, and phrase: whether
    it is one of the phrases that are always reported), one row per input row. Null and wordless
    texts have none.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, "
        "found array<struct<first_word:long,end_word:long,label:string,weight:long,phrase:boolean>>")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where the best-known phrases stand."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("found", lambda x: x["phrase"])
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda x: x["first_word"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        (F.coalesce(F.array_max(F.transform("found", lambda x: x["weight"])), F.lit(0)) / 9.0).alias("score"))
