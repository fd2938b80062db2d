"""Near-duplicate groups and nearest vectors against all-pairs versions."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import near_duplicates, top_k
from tripflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(texts: dict, words_each: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k:k + words_each]) for k in range(max(1, len(words) - words_each + 1))} if words else set()
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def check_groups(spark, texts, words_each=4):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, band string")
    got = near_duplicates.near_duplicates(docs, words_each=words_each).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain_groups(texts, words_each)


def test_groups_of_edited_copies(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "one two three", 6: "x " * 3000, 7: "X " * 2000}
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 30, 200]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    check_groups(spark, texts)


def test_siblings_that_only_their_source_links(spark):
    """The source has the largest id; its copies are too different from each other to be linked."""
    base = [f"w{i}" for i in range(300)]
    texts = {}
    for i in range(40):
        copy = list(base)
        for k in range(8):
            copy[(37 * i + 31 * k) % 297] = f"edit{i}-{k}"
        texts[i] = " ".join(copy)
    texts[99] = " ".join(base)
    check_groups(spark, texts)
    assert {v[1] for v in plain_groups(texts, 4).values()} == {0}


def test_groups_in_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check_groups(spark, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_estimate_similarity():
    hashes = near_duplicates.mix(np.arange(1500, dtype=np.uint64))
    both = np.concatenate([hashes[:1000], hashes[500:]])
    a, b = near_duplicates.sketch(both, np.array([0, 1000, 2000]), 512)
    assert abs((a == b).mean() - 1 / 3) < 0.07
    single = near_duplicates.sketch(hashes[:1], np.array([0, 1, 1]), 64)
    assert (single[0] != near_duplicates._NONE).all() and (single[1] == near_duplicates._NONE).all()


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(500, 400), (400, 500), (7, 7), (600, 600)], "a long, b long"))
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def plain_top(rows, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    for q in usable:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            for rank, (score, i) in enumerate(scores[:k], 1):
                yield q, rank, i, -score


def test_nearest_vectors(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 7, 1) for _ in range(6)]) for i in range(400)]
    rows += [(i, [1.5, -2.0, 0.25, 0.0, 3.0, 1.0]) for i in range(400, 420)]
    rows += [(450, None), (500, [None] * 6), (550, [float("nan")] + [1.0] * 5), (600, [float("inf")] * 6), (650, []), (700, [1.0, 2.0]), (701, [2.0, 1.0])]
    rows += [(750, [1e5] * 6), (751, [3e8, -3e8, 1.0, 0.0, 0.0, 3e8])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("mine"))
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    for block in (8192, 64):
        monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", block)
        monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", block // 16)
        got = top_k.top_k(vectors, F.col("vec_id") % 50 == 0).collect()
        assert sorted(map(tuple, got)) == sorted(plain_top(rows))
    assert top_k.top_k(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_parities_never_overstate_the_difference():
    rng = np.random.default_rng(3)
    for size in (0, 1, 40, 3000):
        common = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        one, other = (np.unique(np.concatenate([common, rng.integers(0, 1 << 63, n, dtype=np.uint64)])) for n in (5, 30))
        words = near_duplicates.parities(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)])).reshape(2, -1)
        assert 0 < np.bitwise_count(words[0] ^ words[1]).sum() <= len(np.setxor1d(one, other))
