"""Resampling, removal of repeated passages and vector codes, against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import importance, substring_dedup, vector_codes

ODD = [None, "", "   \n", "a", "é☃中文 Ünï-cödé", "word " * 300, "x" * 2000 + " tail " + "中" * 700, "same text here twice", "same text here twice"]


def table(spark, texts):
    """Documents with extra columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(k, t, "x", 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, id string, rank int, g int")


def sharing_texts(seed=2):
    """Texts that share passages of many lengths, at any offset, some several times in one text."""
    rng = random.Random(seed)
    passages = [[f"p{rng.randrange(60)}" for _ in range(rng.choice((5, 9, 10, 11, 25, 60)))] for _ in range(12)]
    out = []
    for _ in range(60):
        words: list[str] = []
        for _ in range(rng.randrange(4)):
            words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(15))] + rng.choice(passages)
        out.append(rng.choice((" ", "\n", " \t")).join(words))
    return out + ODD


def brute_removal(texts, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[k:k + size]) for w in split for k in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {k + j for k in range(len(w) - size + 1) if count[tuple(w[k:k + size])] > 1 for j in range(size)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("size", [10, 7])
@pytest.mark.parametrize("group", [2_000_000, 500])
def test_repeated_passages_go_as_by_brute_force(spark, monkeypatch, size, group):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", group)  # 500: nearly every text in a group of its own
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", group)
    texts = sharing_texts()
    rows = substring_dedup.remove_repeats(table(spark, texts), size).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["text"]) for r in rows] == brute_removal(texts, size)
    for r in rows:
        assert sum(s["stop"] - s["start"] for s in r["removed"]) == r["n_removed"]


def test_repeats_of_an_empty_table_and_of_rows_without_id(spark):
    assert substring_dedup.remove_repeats(table(spark, ["a"]).limit(0)).count() == 0
    twice = table(spark, ["a b c d", "a b c d"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [r["n_removed"] for r in substring_dedup.remove_repeats(twice, 3).collect()] == [4, 4]


def brute_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def brute_resampling(texts, target, percent, least):
    found = [brute_features(t) for t in texts]
    s, t = Counter(b for _, f in found for b in f), Counter(b for x in target for b in brute_features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = []
    for k, (n, f) in enumerate(found):
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append([k, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for place, r in enumerate(able[:len(able) * percent // 100]):
        r[4] = place + 1
    return [tuple(r[:5]) for r in out]


def test_resampling_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", 7)
    monkeypatch.setattr(importance, "DIGIT", 3)
    texts = sharing_texts(4) + ["The Cat, the cat; THE CAT 42"]
    target = [texts[3], "the cat sat", None]
    got = importance.importance_resample(table(spark, texts), table(spark, target), percent=40, min_words=5).orderBy("doc_id")
    assert [tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()] == brute_resampling(texts, target, 40, 5)
    assert importance.importance_resample(table(spark, ["a"]).limit(0), table(spark, target)).count() == 0


def test_radix_rank_orders_by_all_keys(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", 5)
    rng = random.Random(1)
    rows = [(rng.randrange(-5, 5), k * 10**15) for k in range(200)] + [(3, None)]
    rng.shuffle(rows)
    got = importance.radix_rank(spark.createDataFrame(rows, "a long, b long"), [F.col("a"), F.col("b")]).orderBy("rank").collect()
    assert [(r["a"], r["b"]) for r in got] == sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0))
    assert [r["rank"] for r in got] == list(range(1, 202))


def brute_codes(vectors, parts, entries, rounds):
    x = [[math.floor(4096 * c) for c in v] for v in vectors]
    width = len(x[0]) // parts
    books, codes, error = [], [[] for _ in x], [0] * len(x)
    for p in range(parts):
        own = [v[p * width:(p + 1) * width] for v in x]
        book = own[:entries]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            at = [nearest(v)[1] for v in own]
            book = [[sum(c) // len(c) for c in zip(*(v for v, a in zip(own, at) if a == k))] if k in at else e for k, e in enumerate(book)]
        for k, v in enumerate(own):
            far, which = nearest(v)
            codes[k].append(which)
            error[k] += far
        books.append(book)
    return books, codes, error


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    good = np.round(rng.normal(size=(150, 12)), 1).astype("float32")  # coarse, so that ties are common
    good[5] = good[2]
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(good)]
    bad = [(-1, None, 1), (-2, [0.0] * 11 + [float("nan")], 1), (-3, [None] + [0.0] * 11, 1), (-4, [float("inf")] * 12, 1), (-5, [], 1)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").repartition(5)
    books = vector_codes.fit_codebooks(vectors, parts=4, entries=16, rounds=4)
    expected, codes, error = brute_codes(good.tolist(), 4, 16, 4)
    assert books.entries.tolist() == expected
    got = vector_codes.encode_vectors(vectors, books, carry=("label",)).orderBy("vec_id").collect()
    assert [(r["vec_id"], list(r["codes"]), r["error"]) for r in got] == [(k, c, e) for k, (c, e) in enumerate(zip(codes, error))]
    back = vector_codes.decode_vectors([bytes(r["codes"]) for r in got], books)
    assert abs(((back - np.floor(good * 4096.0) / 4096) ** 2).sum() * 4096 ** 2 - sum(error)) < 1


def test_vector_codes_without_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.fit_codebooks(none) is None
    assert vector_codes.encode_vectors(none, None).count() == 0


def test_access_tree_keeps_every_possible_winner():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 16, 200):
        points = rng.integers(-6, 7, size=(size, 3))
        queries = rng.integers(-9, 10, size=(500, 3))
        square = ((queries[:, None] - points) ** 2).sum(axis=2)
        number, best = vector_codes.AccessTree(points).nearest(queries)
        assert (number == square.argmin(axis=1)).all() and (best == square.min(axis=1)).all()
