"""Removal of repeated words and bytes against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tripflow.llm import blocks, passages, repeated_bytes, repeated_phrases

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_phrases(texts, size=35):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + size]) for w in words.values() for k in range(len(w) - size + 1))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(size)}
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


def plain_bytes(texts, size=100):
    seen = set()
    for i in sorted(texts):
        data, gone = (texts[i] or "").encode(), set()
        for k in range(len(data) - size + 1):
            piece = data[k:k + size]
            if piece in seen:
                gone.update(range(k, k + size))
            seen.add(piece)
        spans = sum(k in gone and k - 1 not in gone for k in gone)
        yield i, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = [f"wört{i}" for i in range(300)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, other = prose(60), prose(35)
    texts = {0: None, 1: "", 2: " \n ", 3: "a " * 500, 4: "b" * 1000, 5: " ".join(other), 6: "\n".join(other), 7: " ".join(other[:34])}
    for i in range(10, 40):
        part = passage[rng.randrange(20):][:rng.randrange(33, 50)]
        texts[i] = rng.choice([" ", "\n"]).join(prose(rng.randrange(80)) + part + prose(rng.randrange(80)))
    for i in range(40, 50):
        copy = WORD.findall(texts[i - 20])
        copy[len(copy) // 2] = "edited"
        texts[i] = " ".join(copy)
    return texts | {50: texts[20], 51: texts[20], 52: texts[20] + texts[20]}


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, ranges int")
    assert sorted(map(tuple, repeated_phrases.drop_repeated_phrases(docs).collect())) == sorted(plain_phrases(texts))
    got = sorted((*row[:4], bytes(row[4])) for row in repeated_bytes.drop_repeated_bytes(docs).collect())
    assert got == sorted(plain_bytes(texts))


def test_repeats(spark, texts):
    check(spark, texts)


def test_repeats_in_many_chunks(spark, texts, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 500)
    check(spark, texts)


def test_repeats_in_given_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    check(spark, {r.doc_id: r.text for r in rows})


def test_anchors_of_sequences_longer_than_position_numbers(monkeypatch):
    hashes = np.random.default_rng(3).integers(0, 1 << 40, 5000).astype(np.uint64) << np.uint64(20)
    starts = np.flatnonzero(np.arange(4950) % 7)
    whole = blocks.anchors(hashes, starts, 40)
    assert whole.tolist() == [s + int(np.argmin(hashes[s:s + 40] >> np.uint64(28))) for s in starts]
    monkeypatch.setattr(blocks, "_POSITION_BITS", 8)
    parts = blocks.anchors(hashes, starts, 40)
    assert parts.tolist() == [s + int(np.argmin(hashes[s:s + 40])) for s in starts]


def test_windows_shared_on_one_side_of_their_anchor(spark):
    # Passages of exactly the window's size, one byte or word less, and more, in random surroundings.
    rng = random.Random(23)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    shared = [" ".join(word() for _ in range(n)) for n in (24, 25, 26, 34, 35, 36) for _ in range(12)]
    texts = {i: " ".join([word() for _ in range(rng.randrange(40))] + [shared[i % len(shared)]] + [word() for _ in range(rng.randrange(40))])
             for i in range(2 * len(shared))}
    check(spark, texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_phrases.drop_repeated_phrases(docs).count() == repeated_bytes.drop_repeated_bytes(docs).count() == 0


def test_run_index_gives_each_suffix_its_neighbour():
    text = np.frombuffer(b"abcabcabxabcab" * 3 + b"aaaa", np.uint8).astype(np.int64)
    suffixes = [text[i:].tolist() for i in range(len(text))]
    order = sorted(range(len(text)), key=suffixes.__getitem__)
    index = repeated_bytes.RunIndex(text)
    neighbours, shared = index.matching_statistics(np.arange(len(text)))
    for before, place in zip(order, order[1:]):
        alike = next(n for n in range(len(text)) if suffixes[before][n:n + 1] != suffixes[place][n:n + 1])
        assert (neighbours[place], shared[place]) == (before, alike)
    assert len(index.heads) < len(text) / 2


def test_later_matches_in_made_up_texts():
    rng = random.Random(5)
    for _ in range(300):
        size = rng.choice([1, 2, 3, 5, 9])
        texts = [bytes(rng.choices(b"ab", k=rng.choice([0, 1, 3, 10, 40]))) for _ in range(rng.randrange(1, 8))]
        found = repeated_bytes.find_later_matches(texts, size)
        plain = plain_bytes({i: t.decode() for i, t in enumerate(texts)}, size)
        assert [sum(end - start for start, end in spans) for spans in found] == [row[2] for row in plain]


def test_passages_end_with_their_text():
    found = repeated_phrases.find_passages([b"x a", b"a y", b"b z"], np.ones(3, int), 1)
    assert found == [[(1, 2)], [(0, 1)], []]
