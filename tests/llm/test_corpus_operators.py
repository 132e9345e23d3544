"""Corpus operators against brute force on small made-up documents, odd rows included."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from leakguard.llm import (decontamination, fingerprints, languages, license_scan, line_dedup, near_duplicates,
                           packing, personal_data, quality, substring_dedup)

SCHEMA = "doc_id long, text string, lang string, n_words long, score double, rest string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_documents():
    """Random words with planted copies, shared passages and lines, a very long text and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() + rng.choice(["", "", "", ",", "\n"]) for _ in range(n))
    passage, line, base = text(60).replace("\n", " "), "A line that many hold", text(200)
    docs = [text(rng.randint(0, 150)) for _ in range(30)]
    docs += [f"{text(20)} {passage} {text(20)}" for _ in range(5)]
    docs += [f"{text(9)}\n  {line} \n{text(9)}\n{line.upper()}" for _ in range(5)]
    for edits in (0, 0, 1, 2, 3, 8, 30):
        words = base.split(" ")
        for _ in range(edits):
            words[rng.randrange(len(words))] = word()
        docs.append(" ".join(words))
    docs += [None, "", " \n\t ", "one", "Two words", text(30_000), "x" * 100_000, "\n\n\n"]
    order = list(range(len(docs)))
    rng.shuffle(order)
    return [(i * 3, docs[at], "xx", 1, 0.5, "extra") for i, at in enumerate(order)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_lines_of_earlier_documents_go(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    owner = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    want = {i: "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 10 or owner[key(x)] == i)
            for i, text, *_ in rows}
    out = line_dedup.drop_repeated_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in out} == want
    assert sum(r["n_dropped"] for r in out) > 0 and out[0]["rest"]["rest"] == "extra"
    assert line_dedup.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("bucket_strings", [1, 1_000])
def test_passages_of_earlier_documents_go(docs, rows, empty, monkeypatch, bucket_strings):
    monkeypatch.setattr(substring_dedup, "BUCKET_STRINGS", bucket_strings)
    first = {}
    for i, text, *_ in rows:
        words = plain_words(text)
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    want, removed = {}, 0
    for i, text, *_ in rows:
        words = plain_words(text)
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        want[i], removed = " ".join(w for k, w in enumerate(words) if k not in gone), removed + len(gone)
    out = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: r["text"] for r in out} == want
    assert sum(r["n_removed"] for r in out) == removed > 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = plain_words((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    out = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in out} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_benchmark_passages_are_found(spark, docs, rows, empty):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate(LOWER))
    source = next(split(text) for _, text, *_ in rows if len(split(text)) > 100)
    items = [("7", " ".join(source[20:50]).upper()), ("7", None), ("8", " ".join(source[60:64])), ("9", "not there"),
             ("10", " ".join(source[70:76] + ["zzz"] + source[76:83]))]   # the last stands there but for one word
    out = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    windows = {tuple(split(t)[k:k + 13]): i for i, t in items for k in range(max(1, len(split(t)) - 12)) if split(t)}
    for r in out:
        words = split(next(text for i, text, *_ in rows if i == r["doc_id"]))
        found = [(k, w) for w in windows for k in range(len(words)) if tuple(words[k:k + len(w)]) == w]
        assert r["n_hit"] == len({k + j for k, w in found for j in range(len(w))})
        assert r["items"] == sorted({windows[w] for _, w in found})
    assert any(r["items"] for r in out) and len(out) == len(rows)
    assert decontamination.find_passages(empty, empty.withColumn("item_id", F.col("doc_id"))).count() == 0


def test_packing_loses_no_token(docs, rows, empty):
    from tokenizers import Tokenizer
    path = packing.tokenizer_file()
    model = Tokenizer.from_file(path)
    ids = {i: model.encode(text or "", add_special_tokens=False).ids + [2] for i, text, *_ in rows}
    out = packing.pack_documents(docs, path, capacity=512).collect()
    windows, pieces = collections.defaultdict(list), collections.defaultdict(dict)
    for r in out:
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]][r["start"]] = r["token_ids"]
    assert {i: [x for start in sorted(p) for x in p[start]] for i, p in pieces.items()} == ids
    for window in windows.values():
        ends = [0, *[offset + length for offset, length in sorted(window)]]
        assert [offset for offset, _ in sorted(window)] == ends[:-1] and ends[-1] <= 512
    assert packing.pack_documents(empty, path).count() == 0


def test_balance_is_near_equal():
    rng = random.Random(3)
    sizes = [rng.randint(1, 900) for _ in range(400)]
    loads = collections.Counter()
    for size, window in zip(sizes, packing.balance(sizes, 20).tolist()):
        loads[window] += size
    assert sum(loads.values()) == sum(sizes) and max(loads.values()) - min(loads.values()) <= 20


def test_quality_rules_learn_shouting(spark, empty):
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choice("abcd") for _ in range(5)) for _ in range(30)), i % 3 > 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t if good else t.upper() + "!!", None) for i, t, good in rows] + [(-1, None, None)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows] + [(999, None)], "doc_id long, quality int")
    out = {r["doc_id"]: r for r in quality.score_quality(docs, labels).collect()}
    held = [(out[i]["predicted"], int(good)) for i, _, good in rows if out[i]["held_out"]]
    assert len(held) > 60 and sum(a == b for a, b in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in out.values()) and len(out) == 401
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {1.0}


def test_mixed_text_is_labelled_in_spans(spark, empty):
    rng = random.Random(1)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    learn = spark.createDataFrame([(make("abcde", 300), "aa"), (make("vwxyz", 300), "zz"), (None, "aa"),
                                   (make("бгджз", 300), "ru"), ("x", None)], "text string, lang string")
    model = languages.fit_languages(learn)
    one, two = make("abcde", 30), make("vwxyz", 20)
    docs = spark.createDataFrame([(1, f"{one} {two}"), (2, None), (3, "12 !"), (4, make("бгджз", 3))],
                                 "doc_id long, text string")
    out = {r["doc_id"]: r for r in languages.label_languages(docs, model).collect()}
    assert [tuple(s) for s in out[1]["spans"]] == [(0, len(one), "aa"), (len(one) + 1, len(one) + 1 + len(two), "zz")]
    assert [out[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["aa", "und", "und", "ru"]


def test_licences_overlap_once(spark):
    docs = spark.createDataFrame([
        (1, "Licensed under the Apache License, Version 2.0."), (2, "GNU General Public License, version 3. All rights reserved"),
        (3, "CC-BY-SA 4.0 cc by"), (4, None), (5, "the Apache tribe, occasionally"), (5, "MIT License")], "doc_id long, text string")
    out = [(r["doc_id"], [(x["first_word"], x["label"]) for x in r["found"]]) for r in license_scan.scan_licenses(docs).collect()]
    assert sorted(out) == [(1, [(0, "apache-2.0")]), (2, [(0, "gpl-3.0"), (1, "gpl"), (6, "reserved")]),
                           (3, [(0, "cc-by"), (0, "cc-by-sa"), (5, "cc-by")]), (4, []), (5, []), (5, [(0, "mit")])]


def test_licences_at_the_ends_of_texts(spark):
    docs = spark.createDataFrame([(1, "ends in a word"), (2, "All rights reserved"), (3, ""), (4, "CC BY"), (5, "the MIT"), (6, "License")],
                                 "doc_id long, text string").coalesce(1)
    out = {r["doc_id"]: [x["label"] for x in r["found"]] for r in license_scan.scan_licenses(docs).collect()}
    assert out == {1: [], 2: ["reserved"], 3: [], 4: ["cc-by"], 5: [], 6: []}


def test_personal_data_spans(spark, empty):
    # all made up for the test
    docs = spark.createDataFrame([
        (1, "é write a.b@mail.example.com now"), (2, "host 10.0.0.300 or 10.0.0.7"), (3, "card 4111 1111 1111 1111, 4111111111111112"),
        (4, "call +1 (913) 555-3797"), (5, None), (6, "9" * 50_000)], "doc_id long, text string")
    out = {r["doc_id"]: [tuple(s) for s in r["strict"]] for r in personal_data.find_personal_data(docs).collect()}
    assert out == {1: [("email", 8, 28)], 2: [("ip", 19, 27)], 3: [("card", 5, 24)], 4: [("phone", 5, 22)], 5: [], 6: []}
    assert personal_data.find_personal_data(empty).count() == 0


def test_loose_personal_data_is_found_where_it_is_common(spark):
    # all made up for the test
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = []
    for i in range(0, 600, 6):
        rows += [(i, f"write to ann{digits(3)}@mail{digits(1)}.example.com today"), (i + 1, f"call +1 ({digits(3)}) 555-{digits(4)} now"),
                 (i + 2, f"write to bob{digits(3)} at mail{digits(1)} dot example dot org today"),
                 (i + 3, f"call 1 ({digits(3)}) 555-{digits(4)} now"), (i + 4, f"we met at noon{digits(2)}.then left, order {digits(11)}"),
                 (i + 5, f"on 2024-05-{digits(2)} {digits(2)} they came")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = collections.Counter((r["doc_id"] % 6, s["kind"]) for r in found for s in r["spans"] if s["kind"] in ("email", "phone"))
    assert kinds == {(0, "email"): 100, (1, "phone"): 100, (2, "email"): 100, (3, "phone"): 100}


def test_rare_personal_data_counts_among_many_examples(spark):
    # made up for the test: 30 examples of loose emails among 300,000 numbers that are no phone
    number = F.when(F.col("id") < 30, 0.0).otherwise(3.0)
    features = F.array(number, F.when(F.col("id") < 30, 20.0).otherwise(F.col("id") % 400 + 30.0),
                       *[(F.floor(F.col("id") / 400 ** i) % 30).cast("double") for i in range(1, 3)], *[F.lit(0.0)] * 15)
    example = F.struct(features.alias("features"), (F.col("id") < 30).cast("double").alias("label"), F.col("id").alias("source"))
    reported = personal_data.fit_proposals(spark.range(300_000).select(F.array(example).alias("examples")))
    proposals = spark.range(29, 31).select(F.struct(F.when(F.col("id") < 30, "email").otherwise("phone").alias("kind"),
                                                    features.alias("features")).alias("p"))
    assert [r[0] for r in proposals.select(reported(F.col("p"))).collect()] == [True, False]


def test_fingerprints_follow_the_text(spark, docs, rows, empty):
    out = {r["doc_id"]: r for r in fingerprints.edited_documents(docs).collect()}
    ordered = sorted((i, text or "") for i, text, *_ in rows)
    for k, (i, text) in enumerate(ordered):
        half, after = len(text) // 2, ordered[(k + 1) % len(ordered)][1]
        assert out[i]["edited"] == text[:len(text) - half] + after[:half]
    assert fingerprints.edited_documents(empty).count() == 0
    sets = [(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4, 5, 6]), (3, [1, 2, 3, 4, 5]), (4, [7, 8]), (5, [])]
    pairs = fingerprints.similar_fingerprints(spark.createDataFrame(sets, "doc_id long, signatures array<long>"))
    assert [(r["doc_id"], r["other_id"], round(r["likeness"], 3)) for r in pairs.collect()] == [(1, 2, 0.833)]


def test_fingerprints_survive_edits_without_common_words(spark):
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(6))
    texts = [" ".join(word("абвгдежз") for _ in range(60)), "".join(word("天地玄黃宇宙洪荒日月") for _ in range(60)),
             " | ".join(word("bcdfghkm") for _ in range(60)), "the cat and the dog saw a bird in the tall tree " * 9]
    out = fingerprints.edited_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r["doc_id"]: len({*r["signatures"]} & {*r["edited_signatures"]}) / len(r["signatures"]) for r in out.collect()}
    assert min(kept.values()) > 0.4, kept
