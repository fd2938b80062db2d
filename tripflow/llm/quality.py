"""Keep documents that read like trusted ones: text rules and an n-gram ratio.

Byte n-grams are hashed into a fixed number of buckets.  Two multinomials over
the buckets, one of all documents and one of trusted documents, give each
bucket a log-likelihood ratio.  A document's score is the mean ratio of its
n-grams, so long and short documents compare; one fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import Block, covered, find_words, repeated_in_text, text_blocks, window_starts

NGRAM_BYTES = 4
BUCKETS = 1 << 16
TRUSTED_SAMPLE = 20_000
MIN_SCORE = -0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_STARTS_CHAR = np.arange(256) & 0xC0 != 0x80


def _ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of a block and where each text's n-grams begin."""
    starts = window_starts(block.offsets, NGRAM_BYTES)
    buckets = (block.byte_hash()(starts, starts + NGRAM_BYTES) % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.concatenate([[0], np.cumsum(np.maximum(np.diff(block.offsets) - NGRAM_BYTES + 1, 0))])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring bounds."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(block: Block) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for the texts of a block."""
    words = find_words(block)
    in_word = np.zeros(len(block.data) + 1, np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool) if len(words.starts) else in_word[:-1].astype(bool)

    cuts = np.flatnonzero(block.data == ord("\n"))
    line_starts = np.sort(np.concatenate([block.offsets[:-1], cuts + 1]))
    line_ends = np.sort(np.concatenate([block.offsets[1:], cuts]))
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_text = np.searchsorted(block.offsets, line_starts, "right") - 1
    _, repeated_line = repeated_in_text(line_text, block.byte_hash()(line_starts, line_ends))

    windows = window_starts(words.bounds, REPEAT_WINDOW)
    window_hash = words.hashes[:0] if not len(windows) else words.sequence_hash()(windows, windows + REPEAT_WINDOW)
    again, _ = repeated_in_text(words.text[windows], window_hash)
    repeated_word = covered(windows[again], REPEAT_WINDOW, len(words.starts))
    return [words.counts, _sums(_STARTS_CHAR[block.data] & in_word, block.offsets), _sums(_IS_SYMBOL[block.data], block.offsets),
            np.bincount(line_text[repeated_line], minlength=len(block)), _sums(repeated_word, words.bounds)]


def _judge(block: Block, weights: np.ndarray) -> list[np.ndarray]:
    """The columns of ``MEASURES``, the score and whether the text rules fail."""
    buckets, bounds = _ngrams(block)
    score = _sums(weights[buckets], bounds) / np.maximum(np.diff(bounds), 1)
    measures = _measure(block)
    n_words, n_repeated = measures[0], measures[-1]
    return [*measures, score, (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)]


def trusted_ids(labels: DataFrame, id_col: str = "doc_id", limit: int = TRUSTED_SAMPLE) -> DataFrame:
    """Ids labelled as good and not toxic: at most ``limit``, chosen by hash."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    return good.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(limit)


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted against all documents.

    Counts cover every document; ``trusted`` holds at most ``TRUSTED_SAMPLE``
    ids, so it is broadcast.  Only one row per bucket reaches the driver.
    Without trusted documents all weights are zero.
    """
    trusted = trusted.select(F.col(id_col).alias("_trusted_id"))
    flagged = (docs.select(id_col, text_col)
               .join(F.broadcast(trusted), F.col(id_col) == F.col("_trusted_id"), "left")
               .select(F.col(text_col), F.col("_trusted_id").isNotNull()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            chosen = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            for block in text_blocks(batch.column(0)):
                buckets, bounds = _ngrams(block)
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                mine = np.repeat(chosen[block.first:block.first + len(block)], np.diff(bounds))
                totals[1] += np.bincount(buckets[mine], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bucket", "n_all", "n_trusted"])

    counts = (flagged.mapInArrow(count, "bucket long, n_all long, n_trusted long")
              .groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted")).toPandas())
    seen = np.ones((2, BUCKETS))
    seen[0, counts.bucket] += counts.n_all
    seen[1, counts.bucket] += counts.n_trusted
    if not counts.n_trusted.sum():
        return np.zeros(BUCKETS)
    log_share = np.log(seen / seen.sum(axis=1, keepdims=True))
    return log_share[1] - log_share[0]


def quality_report(docs: DataFrame, weights: np.ndarray, min_score: float = MIN_SCORE, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``score`` and ``kept``.

    * ``word_chars``: characters in words; ``n_symbols``: characters of ``SYMBOLS``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in five-word windows that the text holds twice or more
    * ``base_failed``: under ten words, or over 20 % repeated words
    * ``score``: mean log-likelihood ratio of the n-grams, 0 for texts without any
    * ``kept``: not ``base_failed`` and a score of at least ``min_score``

    A null text counts as an empty one and fails.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                *measures, score, failed = _judge(block, weights)
                columns = [pa.array(values.astype(np.int64)) for values in measures]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *columns, pa.array(score), pa.array(failed), pa.array(~failed & (score >= min_score))],
                    [id_col, *MEASURES, "score", "base_failed", "kept"])

    schema = f"`{id_col}` {id_type}, " + ", ".join(f"{name} long" for name in MEASURES) + ", score double, base_failed boolean, kept boolean"
    return docs.select(id_col, text_col).mapInArrow(measure, schema)


def passing(docs: DataFrame, weights: np.ndarray, min_score: float = MIN_SCORE, text_col: str = "text") -> DataFrame:
    """The documents that ``quality_report`` would keep, with all their columns."""
    position = docs.columns.index(text_col)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(position)):
                *_, score, failed = _judge(block, weights)
                yield batch.slice(block.first, len(block)).filter(pa.array(~failed & (score >= min_score)))

    return docs.mapInArrow(choose, docs.schema)
