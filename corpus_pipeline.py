"""Turn raw documents into a deduplicated, redacted, weighted and encoded corpus.

``STAGES`` lists the steps in order.  Each takes a session, the documents kept
so far and the folder of tables, and returns a DataFrame; all but the last
return the columns of ``documents``.  ``run`` writes every step's result as
Parquet below the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, corpus_jobs, mixing, near_duplicates, personal_data, quality
from tripflow.workspace import fresh_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or read unlike trusted ones."""
    trusted = quality.trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    passed = quality.passing(docs, quality.ngram_weights(docs, trusted))
    return passed.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicates.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    spans = personal_data.find_spans(docs).checkpoint()
    redacted = personal_data.redact(docs, personal_data.personal_data(spans, personal_data.fit_judge(spans)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, and shuffle."""
    return mixing.mix_sources(docs, mixing.flattened_weights(docs)).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids."""
    return bpe.encode(docs, corpus_jobs.vocabulary_file(corpus_jobs.WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = corpus_jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
