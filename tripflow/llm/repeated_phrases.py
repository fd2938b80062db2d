"""Take out runs of words that occur more than once in a corpus.

Recurring windows are confirmed by counting, joined to passages and compiled
into Aho-Corasick automata, one per chunk of related texts.  Streaming the
texts through their automaton locates every occurrence of every passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import find_words, text_blocks, window_starts
from .passages import Unit, recurring_ranges, removed_mask

WINDOW_WORDS = 35
GRAM_WORDS = 6


def find_passages(texts: list[bytes], copies: np.ndarray, window: int) -> list[list[tuple[int, int]]]:
    """Word ranges of each text that windows occurring twice or more cover.

    A text with several copies counts that often.  Words are separated by
    single spaces.
    """
    block = next(text_blocks(pa.array(texts, pa.binary()), max_bytes=1 << 62))
    words = find_words(block)
    starts = window_starts(words.bounds, window)
    _, kind = np.unique(words.sequence_hash()(starts, starts + window), return_inverse=True)
    recurs = np.bincount(kind, copies[words.text[starts]])[kind] > 1
    starts = starts[recurs]
    head = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(words.text[starts], prepend=-1) != 0))
    ends = starts[np.append(head[1:], len(starts))[:len(head)] - 1] + window

    automaton = ahocorasick.Automaton()
    raw = block.data.tobytes()
    for first, end in zip(words.starts[starts[head]], words.ends[ends - 1]):
        passage = " " + raw[first:end].decode("utf-8", "replace") + " "
        automaton.add_word(passage, passage.count(" ") - 1)
    if not len(automaton):
        return [[] for _ in texts]
    automaton.make_automaton()
    return [_locate(automaton, " " + text.decode("utf-8", "replace") + " ") for text in texts]


def _locate(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int]]:
    ranges: list[tuple[int, int]] = []
    at = words = 0
    for end, n_words in automaton.iter(text):
        words += text.count(" ", at, end)
        at = end
        ranges.append((words - n_words, words))
    return ranges


def drop_repeated_phrases(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a ``window``-word run that also starts elsewhere.

    All occurrences go, also those within one document.  Columns: the id,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one
    space.  Null texts have no words.  Ids must be unique.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    unit = Unit(words=True, window=window, gram=min(GRAM_WORDS, window))
    ranges = recurring_ranges(plain, unit, lambda texts, copies: find_passages(texts, copies, window), once_kept=False)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, raw = find_words(block), block.data.tobytes()
                kept, removed = [], []
                for i, spans in enumerate(batch.column(2).slice(block.first, len(block)).to_pylist()):
                    low, high = words.bounds[i:i + 2]
                    left = low + np.flatnonzero(~removed_mask(spans, high - low))
                    kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[left], words.ends[left])]).decode("utf-8", "replace"))
                    removed.append(high - low - len(left))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(words.counts.astype(np.int64)), pa.array(removed, pa.int64()), pa.array(kept)],
                    [id_col, "n_words", "n_removed", "kept_text"])

    return plain.join(ranges, "id", "left").mapInArrow(cut, f"`{id_col}` long, n_words long, n_removed long, kept_text string")
