"""Filter orders, bit fingerprints and whitening against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripflow.llm import corpus_jobs, filter_audit, fingerprints, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(docs, labels):
    """docs: (doc_id, text, source); labels: (doc_id, quality, toxic)."""
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    counts = defaultdict(lambda: [0] * 6)
    shapley = defaultdict(int)
    for i, text, source in docs:
        text, part = text or "", source or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": i is not None and least[text] < i}
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row = counts[part, "".join(order), step]
                here = failed[f] and not gone
                row[2] += failed[f] and gone
                gone = gone or here
                row[0] += not gone
                row[1] += here
                row[3] += failed[f] and sum(failed.values()) == 1
                row[4] += here and i in good
                row[5] += here and i in toxic
                shapley[part, f] += here
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in counts.items()}


def check_audit(docs, labels):
    expected = plain_audit([(r.doc_id, r.text, r.source) for r in docs.collect()], [(r.doc_id, r.quality, r.toxic) for r in labels.collect()])
    got = filter_audit.audit(filter_audit.failure_masks(docs, labels)).collect()
    assert len(got) == len(expected)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == expected


def test_filter_orders_over_odd_rows(spark, monkeypatch):
    long = " ".join(f"word{i}" for i in range(300))
    texts = [None, "", "", long, long, long + " #", "A" * 50, "x " * 400, "x " * 400, long.upper(), " \t\n", "one " + long * 30]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "kept") for i, t in enumerate(texts)]
    rows += [(3, long, "s0", None), (None, long, "s1", None), (None, "", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (4, 1, None), (4, None, 1), (5, 0, 1), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    check_audit(docs, labels)
    monkeypatch.setattr(filter_audit, "PARTS_HELD", 1)
    check_audit(docs, labels.limit(0))
    assert filter_audit.audit(filter_audit.failure_masks(docs.limit(0), labels)).count() == 0


def test_filter_orders_over_given_documents(spark, odd):
    check_audit(spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{odd}/labels.parquet"))


def test_counters_do_not_overflow_into_each_other():
    counters = filter_audit.StepCounters(2)
    total = (2**62) * counters.packed(0b11, True, False) + 5 * counters.packed(0, False, False)
    assert counters.unpack(total).tolist() == [[[5, 2**62, 0, 0, 2**62, 0], [5, 0, 2**62, 0, 0, 0]]] * 2


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    """marks: fingerprint by document id."""
    values = sorted(set(marks.values()))
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    bits = np.array(values, np.uint64)
    for k, v in enumerate(values):
        for other in bits[k + 1:][np.bitwise_count(bits[k + 1:] ^ bits[k]) <= 4].tolist():
            group[root(v)] = root(other)
    least = {}
    for i, v in marks.items():
        least[root(v)] = min(i, least.get(root(v), i))
    return {i: least[root(v)] for i, v in marks.items()}


def edited_copies(families, copies, seed=1):
    rng = random.Random(seed)
    texts = []
    for family in range(families):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [4096, 8])
def test_groups_of_similar_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "CELL_BLOCK", block)
    texts = [None, "", " \n", "One", "one", "a b c", "A  B\tC", "Ünï CODE ß İ x", "x " * 9000, *edited_copies(8, 60)]
    docs = spark.createDataFrame([(i + 3, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in fingerprints.similar_fingerprints(docs).collect()}
    marks = {i + 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == marks
    expected = plain_components(marks)
    assert len(set(expected.values())) < len(texts) / 2
    assert {i: r.component_id for i, r in got.items()} == expected
    assert fingerprints.similar_fingerprints(docs.limit(0)).count() == 0


def test_similar_fingerprints_of_given_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    marks = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    expected = plain_components(marks)
    got = corpus_jobs.documents_with_similar_fingerprints(spark, sf001)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert {tuple(r) for r in got.collect()} == {(i, f"{m:016x}", expected[i]) for i, m in marks.items()}


def test_fingerprints_agree_with_sparks_hash(spark):
    text = "one two three four"
    assert fingerprints.fingerprint(text.encode()) == spark.range(1).select(F.xxhash64(F.lit(text))).first()[0]


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(f"w{i}" for i in range(500)).encode()
    whole = np.concatenate(list(fingerprints.shingle_hashes(text)))
    monkeypatch.setattr(fingerprints, "_PIECES", re.compile(rb"(?s).{1,7}[^\x20\x09-\x0D]*"))
    parts = list(fingerprints.shingle_hashes(text))
    assert len(parts) > 100 and np.concatenate(parts).tolist() == whole.tolist()


def plain_whitening(rows, k):
    """By a numerical eigensolver, from rows of (id, vector)."""
    ids = [i for i, _ in rows]
    x = np.floor(64 * np.array([v for _, v in rows], float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    deviation = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    return ids, deviation, centred @ axes / np.sqrt(values), values / centred.var(axis=0).sum()


def check_whitening(vectors, got, k):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    ids, deviation, whitened, explained = plain_whitening(rows, k)
    got = got.orderBy("vec_id", "component").collect()
    assert len(got) == len(rows) * k and {r.n for r in got} == {len(rows)}
    order = np.argsort(ids, kind="stable")
    assert [r.deviation for r in got[::k]] == [deviation[i] for i in order]
    found = np.array([r.whitened for r in got]).reshape(-1, k)
    signs = np.sign((found * whitened[order]).sum(axis=0))
    assert np.abs(found * signs - whitened[order]).max() < 1e-7
    assert np.abs(np.array([r.explained for r in got[:k]]) / explained - 1).max() < 1e-9
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9


def test_whitening_of_given_embeddings(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    got = corpus_jobs.whitened_embeddings(spark, sf001)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    check_whitening(vectors, got, 32)


def test_whitening_of_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(50, 3), rng.gauss(0, 1), rng.gauss(0, 2), 7.0]) for i in range(200)]
    rows += [(300, None), (301, []), (302, [None] * 4), (303, [float("nan"), 1.0, 1.0, 1.0]), (304, [float("inf")] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("component", F.lit("mine"))
    check_whitening(vectors, whitening.whiten(vectors), 3)
    assert whitening.whiten(vectors.filter("vec_id >= 300")).count() == 0
    assert whitening.whiten(vectors.filter("vec_id = 3")).count() == 0
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(vectors.union(spark.createDataFrame([(1, [1.0], "")], vectors.schema)))


def test_whitening_with_equal_variances(spark):
    """All axes explain the same, so any turn of them is right; the result must still be white."""
    corners = [(8 * a + 4 * b + 2 * c + d, [a - 0.5, b - 0.5, c - 0.5, 10.0 * d]) for a in (0, 1) for b in (0, 1) for c in (0, 1) for d in (0, 1)]
    got = whitening.whiten(spark.createDataFrame(corners, "vec_id long, embedding array<double>")).orderBy("vec_id", "component").collect()
    white = np.array([r.whitened for r in got]).reshape(16, 4)
    assert np.abs(white.T @ white / 16 - np.eye(4)).max() < 1e-12
    assert [round(r.explained * 103) for r in got[:4]] == [100, 1, 1, 1]


def test_characteristic_polynomial(spark):
    rng = np.random.default_rng(0)
    half = rng.integers(-1000, 1000, (6, 6)).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, half @ half.T)
    assert polynomial[-1] == 1 and polynomial[-2] == -np.trace(half @ half.T)
    assert whitening.characteristic_polynomial(spark, np.diag([2, 0, 5, 5]).astype(object)) == [0, -50, 45, -12, 1]
    roots = whitening.largest_roots([0, -50, 45, -12, 1], 4)
    assert np.allclose([float(r) for r in roots], [5, 5, 2, 0], atol=1e-20)
