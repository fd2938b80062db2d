"""Jobs that apply the corpus operators to the tables of a folder.

Each function takes a session and a folder with ``documents.parquet`` (and
``embeddings.parquet`` or ``labels.parquet`` where named) and returns one row
per document or query, with digests in place of long texts.  Vocabulary files
are found in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, filter_audit, fingerprints, licences, mixing, near_duplicates, personal_data, quality, repeated_bytes, repeated_phrases,
               token_counts, top_k, whitening)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.token_counts(documents(spark, tables_dir), token_counts.zipf_pieces(vocabulary_file(PIECE_MODEL)))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and their decoding, as counts and digests."""
    ids = F.col("token_ids")
    encoded = bpe.encode(documents(spark, tables_dir).select("doc_id", "text"), vocabulary_file(WORD_TOKENIZER), decoded_col="decoded")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids, " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict on every document, against labelled good ones."""
    docs = documents(spark, tables_dir)
    trusted = quality.trusted_ids(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.quality_report(docs, quality.ngram_weights(docs, trusted))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and lines that are a known licence text."""
    return licences.licence_matches(documents(spark, tables_dir), licences.known_digests(spark))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of documents with sources at the square root of their size, shuffled."""
    docs = documents(spark, tables_dir)
    return mixing.mix_sources(docs, mixing.flattened_weights(docs))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, and all spans."""
    spans = personal_data.find_spans(documents(spark, tables_dir)).checkpoint()
    report = personal_data.personal_data(spans, personal_data.fit_judge(spans))
    kinds = F.transform("found", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return report.select("doc_id", *counts, F.sha2(_span_list(F.col("found")), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir), words_each=4)


def documents_without_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 35-word runs that recur."""
    left = repeated_phrases.drop_repeated_phrases(documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings seen earlier."""
    left = repeated_bytes.drop_repeated_bytes(documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order of five text filters removes at each step, per source."""
    return filter_audit.audit(filter_audit.failure_masks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")))


def documents_with_similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in four bits or fewer; fingerprints as hexadecimal digits."""
    found = fingerprints.similar_fingerprints(documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings along their 32 widest principal components, each scaled to variance 1."""
    return whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
