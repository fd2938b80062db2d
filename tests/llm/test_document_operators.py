"""Corpus operators against plain Python versions on small, odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from tripflow.llm import bpe, licences, mixing, personal_data, quality, token_counts
from tripflow.llm.blocks import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: numbers, addresses and keys in them belong to nobody.
TEXTS = [
    "The cat sat on the mat. The cat sat on the mat. The cat sat on the mat again, twice.",
    "a\nb c\na\n\nb c \nb c\n" + "x y z " * 30,
    None, "", "   \n\t ", "Ünïcode ΑΣ ΟΔΟΣ İstanbul 漢字 🎉🎉 ½ don't I'll <|endoftext|>rrrrr ññññ",
    "#*$%&|<> " * 12 + "plain words follow here and there and everywhere else too",
    "mail me@example.com or me.too@sub.example.co.uk_x@y.z, not me@host; 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 0000001.2.3.4",
    "cards 4111 1111 1111 1111 and 4111 1111 1111 1112 call +1 (555) 010-9999 or +123 password=0a1b2c3d4e5f60718293 end",
    "long " * 5000, "x" * 20000, "a.b@" * 300 + "c.d", "+1" + " " * 3000 + "2",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "src" + str(i % 3), "kept") for i, text in enumerate(TEXTS)] + [(100, TEXTS[0], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pieces():
    return token_counts.zipf_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_token_counts_match_a_unigram_model(docs, pieces):
    model = models.Unigram([*pieces.items(), ("<unk>", -100.0)], len(pieces), False)
    got = by_id(token_counts.token_counts(docs, pieces))
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        assert got[i].n_words == len(words)
        if all(c in pieces for c in "".join(words)):
            assert got[i].n_tokens == sum(len(model.tokenize(token_counts.WORD_START + w)) for w in words)
    assert got[100].n_tokens == got[0].n_tokens


def test_unknown_characters_count_their_bytes():
    trie = token_counts.WordTrie({"a": -1.0, "ab": -1.5})
    assert [trie.insert(w) for w in ("ab", "a", "aba", "a🎉", "")] == [1, 1, 2, 5, 0]


def test_encoding_matches_the_tokenizers_library(docs, word_file):
    library = Tokenizer.from_file(word_file)
    encoded = bpe.encode(docs, word_file)
    assert encoded.columns == ["doc_id", "source", "score", "token_ids"]
    ids, texts = by_id(encoded), by_id(bpe.decode(encoded, word_file))
    for i, text in enumerate(TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i].token_ids == expected
        assert texts[i].text == library.decode(expected, skip_special_tokens=False)


def test_encoding_of_rare_characters_matches_the_library(word_file):
    library, own = Tokenizer.from_file(word_file), bpe.WordTokenizer(word_file)
    rng = random.Random(1)
    # Unassigned, upper-case, combining and separating characters among all others.
    special = [0x58B, 0x3A3, 0x130, 0x1E, 0x301, 0x85, 0x2028, 0x3C]
    for _ in range(3000):
        text = "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x80, 0xD800), rng.randrange(0x1F000, 0x20000), rng.choice(special)])) for _ in range(12))
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_columns_with_the_names_of_new_ones_survive(docs, word_file):
    taken = docs.withColumnsRenamed({"source": "token_ids", "score": "decoded"})
    coded = bpe.encode(taken, word_file, decoded_col="decoded")
    assert coded.columns == ["doc_id", "token_ids", "decoded", "token_ids_", "decoded_"]
    assert by_id(coded)[0].token_ids == "src0" and by_id(coded)[0].decoded_.startswith("the</w> cat</w>")
    numbered = docs.withColumn("copy", F.lit(77))
    mixed = mixing.mix_sources(numbered, mixing.flattened_weights(numbered), epochs=3)
    assert {r["copy"] for r in mixed.collect()} == {77} and mixed.agg(F.max("copy_")).first()[0] > 1


def test_a_new_trie_gives_the_same_counts(docs, pieces, monkeypatch):
    whole = by_id(token_counts.token_counts(docs, pieces))
    monkeypatch.setattr(token_counts, "MOST_NODES", 10)
    monkeypatch.setattr(token_counts, "text_blocks", lambda column: text_blocks(column, max_bytes=50))
    assert by_id(token_counts.token_counts(docs, pieces)) == whole


def test_repeated_symbols_merge_from_the_left():
    automaton = bpe.MergeAutomaton({"u": 0, "v": 1, "uu": 2, "uuuu": 3, "uuv": 4}, [("u", "u"), ("uu", "uu"), ("uu", "v")])
    assert automaton.encode_word("uuu") == (2, 0)
    assert automaton.encode_word("uuuuuv") == (3, 0, 1)
    assert automaton.encode_word("uuuuuuv") == (3, 4)


def plain_measures(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered)]


def test_quality_measures_and_verdict(spark, docs):
    weights = quality.ngram_weights(docs, spark.createDataFrame([(0,), (8,)], "doc_id long"))
    assert weights.shape == (quality.BUCKETS,) and weights.any()
    report = quality.quality_report(docs, weights)
    for i, row in by_id(report).items():
        measures = plain_measures(TEXTS[i % 100] or "")
        assert [row[name] for name in quality.MEASURES] == measures
        assert row.base_failed == (measures[0] < 10 or 100 * measures[4] > 20 * measures[0])
        assert row.kept == (not row.base_failed and row.score >= quality.MIN_SCORE)


def test_quality_separates_labelled_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    fitted, held_out = labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1")
    report = quality.quality_report(docs, quality.ngram_weights(docs, quality.trusted_ids(fitted)))
    kept = report.filter("NOT base_failed").join(held_out, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    rates = {row.quality: row.share for row in kept.collect()}
    assert rates[1] > 0.995 and rates[0] < 0.05


def test_without_trusted_documents_only_the_rules_decide(spark, docs):
    weights = quality.ngram_weights(docs, spark.createDataFrame([], "doc_id long"))
    assert not weights.any()
    assert quality.quality_report(docs.limit(0), weights).count() == 0


def test_licence_texts_match_whatever_their_spelling(spark):
    notice = "Copyright (c) 2020 Somebody\n" + licences.MIT_TEXT.upper().replace(",", " ,")
    docs = spark.createDataFrame([
        (1, notice), (2, "some words\n** released under the mit LICENCE **\nmore"), (3, licences.ISC_TEXT + " and more"),
        (4, None), (5, ""), (6, "Copyright 2020"), (6, "SPDX-License-Identifier: ISC")], "doc_id long, text string")
    found = licences.licence_matches(docs.withColumn("line", docs.doc_id), licences.known_digests(spark))
    assert {(r.doc_id, r.line, r.licence) for r in found.collect()} == {(1, 0, "MIT"), (2, 2, "MIT"), (6, 0, "ISC"), (6, 1, "ISC")}


def test_only_real_notices_are_dropped_from_licence_texts(spark):
    words = " ".join(licences.MIT_TEXT.split())
    wrapped = [textwrap.fill(words, width) for width in range(60, 90)]
    assert any("\nCOPYRIGHT HOLDERS" in text for text in wrapped) and any("\ncopyright notice" in text for text in wrapped)
    notices = ["Copyright (c) 2020 Somebody", "copyright 2020", "Copyright Some Body", "(c) Some Body", "© 2020", "Copyright (C) 2020 A\nAll rights reserved."]
    texts = [words, *wrapped, *(f"MIT License\n\n{notice}\n\n{wrapped[18]}" for notice in notices)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.licence_matches(docs, licences.known_digests(spark)).filter("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, "MIT") for i in range(len(texts))]


def test_full_licence_texts_are_found(spark):
    texts = licences.full_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= {name for name, _ in texts}
    forms = [(name, form) for name, text in texts for form in (text, text.replace("\n", "\r\n"), " ".join(text.split()))]
    forms += [("GPL-3.0", text.split("END OF TERMS")[0]) for name, text in texts if name == "GPL-3.0"]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(forms)], "doc_id long, text string")
    found = licences.licence_matches(docs, licences.known_digests(spark)).filter("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, (name, _) in enumerate(forms)]


def test_mixing_reaches_the_target_weights(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "CASE WHEN id < 5000 THEN 'big' WHEN id < 5900 THEN 'small' END source",
                                        "repeat('x', 10) text", "'mine' copy")
    weights = mixing.flattened_weights(docs).selectExpr("source", "chars", "1D weight")
    mixed = mixing.mix_sources(docs, weights, epochs=2.0, seed=3)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small", None}
    assert all(abs(n - 4000) < 400 for n in counts.values())
    again = mixing.mix_sources(docs, weights, epochs=2.0, seed=3)
    assert sorted(map(tuple, mixed.select("doc_id", "copy").collect())) == sorted(map(tuple, again.select("doc_id", "copy").collect()))
    repeats = Counter(r.doc_id for r in mixed.filter("source = 'small'").collect())
    shares = np.bincount(list(repeats.values()), minlength=12)[:12] / 900
    assert abs(shares[4] - 0.1858) < 0.05  # Poisson with mean 40 / 9


def test_mixing_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, mixing.flattened_weights(docs)).count() == 0


def plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_certain_spans_match_the_plain_patterns(docs):
    for i, row in by_id(personal_data.find_spans(docs)).items():
        assert [tuple(s) for s in row.found] == list(plain_spans(TEXTS[i % 100] or ""))


def test_trees_find_credentials_that_nothing_marks(spark):
    digest = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(600)]
    rows = [(i, f"so the password={d[:12 + i % 29]} works") if i % 2 else (i, f"see {"-".join(["part", "of"] * (1 + i % 5))}-section-{i}") for i, d in enumerate(digest)]
    rows += [(1000, f"found {digest[1][:40]} there"), (1001, "an ordinary sentence"), (1002, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = personal_data.find_spans(docs)
    judge = personal_data.fit_judge(spans.filter("doc_id < 1000"))
    assert judge is not None
    report = personal_data.personal_data(spans, judge)
    got = by_id(report)
    assert [tuple(s) for s in got[1000].spans] == [("secret", 6, 46)]
    assert not got[1001].spans and not got[1002].spans and not got[0].spans
    redacted = by_id(personal_data.redact(docs, report))
    assert redacted[1000].text == "found <secret> there" and redacted[1002].text is None and redacted[1001].text == "an ordinary sentence"


def test_without_proposals_the_certain_spans_stay(docs):
    spans = personal_data.find_spans(docs.filter("doc_id IN (0, 7)"))
    assert personal_data.fit_judge(spans) is None
    assert by_id(personal_data.personal_data(spans, None))[7].spans == by_id(spans)[7].found


def test_rare_credentials_are_learned_and_kept_without_a_judge(spark):
    # The keys and passwords are made up for this test.
    digest = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(120)]
    rows = [(i, f"the token = {d} works") for i, d in enumerate(digest)] + [(i, f"see part-of-section-{i} here") for i in range(1000, 21000)]
    rows += [(50000, f"found {digest[1]} there")]
    spans = personal_data.find_spans(spark.createDataFrame(rows, "doc_id long, text string")).checkpoint()
    judge = personal_data.fit_judge(spans.filter("doc_id < 50000"))
    assert judge is not None
    got = by_id(personal_data.personal_data(spans.filter("doc_id < 1010 OR doc_id = 50000"), judge))
    assert [tuple(s) for s in got[50000].spans] == [("secret", 6, 46)] and got[0].spans and not got[1000].spans
    only_marked = spans.filter("doc_id < 120")
    assert personal_data.fit_judge(only_marked) is None
    assert all(len(row.spans) == 1 for row in personal_data.personal_data(only_marked, None).collect())


def test_trees_are_fitted_to_every_proposal(spark):
    # Made-up proposals, no two alike: marked ones are long, others short.
    names = personal_data.FEATURES
    features = F.array(*(F.lit(0.0) if name != "length" else F.when(F.col("id") % 3 == 0, 1e6).otherwise(0.0) + F.col("id") for name in names))
    span = F.struct(F.lit("secret").alias("kind"), F.lit(0).alias("start"), F.lit(9).alias("end"), (F.col("id") % 3 == 0).alias("marked"), features.alias("features"))
    model, thresholds = personal_data.fit_judge(spark.range(60_000).select(F.col("id").alias("doc_id"), F.array(span).alias("proposed")))
    root = model.stages[-1].trees[0]._call_java("rootNode")
    assert root.impurityStats().rawCount() == 60_000 and set(thresholds) == {"secret"}


def test_long_credentials_are_reported_whole(spark):
    # Made up for this test.
    named, late_digit = "token=" + "aB3-" * 100, "x" * 300 + "7" + "y" * 300
    spans = personal_data.find_spans(spark.createDataFrame([(1, f"a {named} b"), (2, f"a {late_digit} b")], "doc_id long, text string"))
    assert [tuple(s) for s in by_id(personal_data.personal_data(spans, None))[1].spans] == [("secret", 2, 2 + len(named))]
    assert [(p.start, p.end) for p in by_id(spans)[2].proposed] == [(2, 2 + len(late_digit))]


def test_other_kinds_of_personal_data(spark):
    # Names, numbers and passwords are made up for this test.
    cases = {
        "ring (555) 123-4567 now": [("phone", "(555) 123-4567")],
        "phone: 555-123-4567, thanks": [("phone", "555-123-4567")],
        "ssn 123-45-6789.": [("id", "123-45-6789")],
        "use password=P@ss!word9, then go": [("secret", "password=P@ss!word9")],
        "pay to GB82 WEST 1234 5698 7654 32 soon": [("account", "GB82 WEST 1234 5698 7654 32")],
        "account no. 1234 5678 901 closed": [("account", "1234 5678 901")],
        "Hi, my name is Jane Example and I live at 12 Old Mill Road now": [("name", "Jane Example"), ("address", "12 Old Mill Road")],
        "In 1999 the score was 100 200 300, see 000-12-3456 or https://example.org/page": [],
    }
    spans = personal_data.find_spans(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string"))
    got = by_id(personal_data.personal_data(spans, None))
    for i, (text, wanted) in enumerate(cases.items()):
        assert [(s.kind, text[s.start:s.end]) for s in got[i].spans] == wanted


def test_many_spans_in_one_text(spark):
    # Made up for this test: numbers that overlap nothing, in one long text.
    text = " and ".join(f"(555) {100 + i % 900}-{1000 + i % 9000}" for i in range(20000))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    report = personal_data.personal_data(personal_data.find_spans(docs), None)
    assert len(by_id(report)[1].spans) == 20000
    redacted = by_id(personal_data.redact(docs, report))
    assert redacted[1].text == " and ".join(["<phone>"] * 20000) and redacted[2].text is None and redacted[3].text == ""


def test_the_corpus_redacts_by_trees_that_saw_every_proposal(spark, monkeypatch):
    # The passwords are made up for this test.
    digest = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(600)]
    rows = [(i, f"so the password={d[:12 + i % 29]} works" if i % 2 else f"see {'-'.join(['part', 'of'] * (1 + i % 5))}-section-{i}", 0) for i, d in enumerate(digest)]
    docs = spark.createDataFrame([*rows, (1000, f"found {digest[1][:40]} there", 0)], "doc_id long, text string, n_chars long")
    judges, fit = [], personal_data.fit_judge
    monkeypatch.setattr(personal_data, "fit_judge", lambda spans: judges.append(fit(spans)) or judges[-1])
    redacted = by_id(corpus_pipeline.redact_personal_data(spark, docs, ""))
    assert redacted[1000].text == "found <secret> there" and redacted[1].text == "so the <secret> works"
    proposals = personal_data.find_spans(docs).select(F.explode("proposed").alias("p")).select("p.kind", "p.marked", "p.features").distinct().count()
    assert judges[0][0].stages[-1].trees[0]._call_java("rootNode").impurityStats().rawCount() == proposals
