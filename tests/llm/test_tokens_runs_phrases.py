"""Byte-pair tokens, repeated runs and collocations against their libraries or brute force."""

import base64
import collections
import random
import re

import pytest

from leakguard.llm import byte_pairs, collocations, repeated_runs

SCHEMA = "doc_id long, text string, lang string, n long, score double, ids string"


def rows_of(texts, lang="xx"):
    return [(i, text, lang, 1, 0.5, "extra") for i, text in enumerate(texts)]


def test_tokens_equal_the_library(spark):
    import tiktoken
    path = byte_pairs.rank_file()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    kinds = ["ab", "aeiou nrt", " \n", "a \n", " a \t", "\x00\xffሴ\xe9 ", "0123456789abcdef", " 's't re'll", "thequick brown"]
    texts = ["".join(rng.choice(kind) for _ in range(rng.randint(0, 60))) for kind in rng.choices(kinds, k=2_000)]
    texts += [None, "", "<|endoftext|>", "x" * 100_000, "ab" * 30_000, "".join(rng.choices("abcdefgh", k=50_000)), "same", "same"]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    out = {r["doc_id"]: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()}
    for i, text in enumerate(texts):
        want = b"".join(token.to_bytes(4, "little") for token in library.encode_ordinary(text or ""))
        assert out[i]["ids"] == want and out[i]["decoded"] == (text or "").encode()
    assert byte_pairs.encode_texts(docs.limit(0), path).count() == 0


def test_common_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 40)
    seen, encode = collections.Counter(), byte_pairs.BytePairs.encode
    monkeypatch.setattr(byte_pairs.BytePairs, "encode", lambda self, match: seen.update([match]) or encode(self, match))
    tokens = byte_pairs._encoder.__wrapped__(byte_pairs.rank_file())
    results = set()
    for n in range(3):
        results.add(tuple(tokens(" commonest")))
        for i in range(100):
            tokens(" rare" + "x" * (100 * n + i))
    assert seen[" commonest"] == 1 and len(results) == 1


def runs_by_hand(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


@pytest.mark.parametrize("block", [300, 1 << 21])
def test_runs_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_runs, "BLOCK_PLACES", block)
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "la " * 3_000]
    for _ in range(300):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([1, 11, 12, 13, 40, 150]))]
        start, period = rng.randrange(len(words)), rng.randint(1, 40)
        if rng.random() < 0.5:
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    out = {r["doc_id"]: r for r in repeated_runs.collapse_repeated_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_by_hand(words)
        gone = {k for start, q, length in runs for k in range(start + q, start + length)}
        assert [(r["start"], r["period"], r["length"]) for r in out[i]["runs"]] == runs
        assert out[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert repeated_runs.collapse_repeated_runs(docs.limit(0)).count() == 0


def phrases_by_hand(rows, least, top):
    counts = collections.defaultdict(collections.Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        total, found = sum(n for p, n in f.items() if len(p) == 1), []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            if not any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                       for q, b in often.items()):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1_500, 8 << 20])
def test_collocations_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(collocations, "SORTED_BYTES", size)
    monkeypatch.setattr(collocations, "RANGE_BYTES", size)
    monkeypatch.setattr(collocations, "CUT_TEXTS", 0.5)
    rng = random.Random(8)
    words = ["of", "the", "The", "sea", "été", "a\x01", "a", "\x00", "new", "York"]
    rows = [(None, None, None, 1, 0.5, "x"), (1, "", "xx", 1, 0.5, "x"), (2, " .,\n", "xx", 1, 0.5, "x"), (3, "z" * 20_000, "a b", 1, 0.5, "x")]
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randint(1, 30)))
        rows.append((i, text + rng.choice(["", "new york city hall", "New  York City"]), rng.choice(["xx", "xx", "yy", None, "x"]), 1, 0.5, "x"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = sorted(tuple(r) for r in collocations.find_collocations(docs, 5, 40).collect())
    assert out == phrases_by_hand(rows, 5, 40) and len(out) > 60
    assert collocations.find_collocations(docs.limit(0)).count() == 0
