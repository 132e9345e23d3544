"""Corpus operators on inputs that are hard to spread, to hash or to number. All texts are made up."""

import random
import time

import numpy as np
import pytest

from leakguard.llm import fingerprints, languages, line_dedup, near_duplicates
from leakguard.llm.text_batches import span_hashes


def words_of(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


@pytest.mark.parametrize("small_node", [8, 2048])
def test_shared_passages_do_not_hide_near_copies(spark, monkeypatch, small_node):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)
    rng = random.Random(11)
    shared = words_of(rng, 60)
    texts = [shared + words_of(rng, 60) for _ in range(150)]
    for i in range(0, 60, 2):   # a near copy of every second text
        texts.append(texts[i][:-2] + words_of(rng, 2))
    crowd = words_of(rng, 200)
    texts += [crowd + words_of(rng, 3) for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    out = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    want = {i: i for i in range(150)} | {150 + i: 2 * i for i in range(30)} | {i: 180 for i in range(180, 220)}
    assert out == want


def test_unlike_documents_with_shared_passages_are_no_candidates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 16)
    rng = random.Random(12)
    shared = words_of(rng, 60)
    docs = spark.createDataFrame([(i, " ".join(shared + words_of(rng, 60))) for i in range(400)], "doc_id long, text string")
    sketches = docs.mapInArrow(near_duplicates._sketches, "doc_id long, n_shingles long, digest_a long, digest_b long, sketch binary")
    links = near_duplicates.candidate_links(sketches.select("doc_id", "sketch"))
    assert links.where("a <> b").count() < 20


def test_patterns_of_two_symbols_have_different_hashes(spark):
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    one, two = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    data = np.frombuffer((one + two).encode(), np.uint8)
    for which in (0, 1):
        assert len(set(span_hashes(data, np.array([0, 4096]), np.array([4096, 8192]), which))) == 2
    twice = np.frombuffer(b"some words, some words", np.uint8)
    assert len(set(span_hashes(twice, np.array([0, 12]), np.array([10, 22])))) == 1
    out = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, one), (2, two), (3, one)], "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: one, 2: two, 3: ""}


@pytest.mark.parametrize("count", [1, 127, 300])
def test_any_number_of_languages(count):
    scores = np.full((2 * count, count), -5, np.float32)
    scores[np.arange(2 * count), np.repeat(np.arange(count), 2)] = 20
    assert languages.viterbi(scores, np.array([0, 2 * count])).tolist() == np.repeat(np.arange(count), 2).tolist()


def test_next_documents_of_sparse_ids(spark):
    rng = random.Random(13)
    ids = sorted({rng.randrange(-2**63, 2**63) for _ in range(200)} | set(range(5_000, 5_050)) | {-1, 0, 1023, 1024})
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    out = {r["doc_id"]: r["next"]["text"] for r in fingerprints.with_next(docs, {}).collect()}
    assert out == {i: f"text {after}" for i, after in zip(ids, ids[1:] + ids[:1])}


def test_long_runs_of_common_words_take_linear_time(spark):
    texts = ["the " * 200_000 + "tall tree stands", "the of tall, and the tree the the stands", "the tall tree of stands"]
    began = time.monotonic()
    out = {r["doc_id"]: r["signatures"] for r in fingerprints.edited_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert time.monotonic() - began < 60
    assert len(out[0]) == 1 and set(out[0]) < set(out[1]) | set(out[2])
