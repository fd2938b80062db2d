"""Take out byte strings that occur earlier in a corpus, with a run-length index.

Texts that may share a long match are indexed together.  Their suffixes are
sorted, and the byte before each suffix gives the Burrows-Wheeler transform,
which has few runs when texts repeat.  Only run boundaries are kept: the
suffixes on both sides and how far they agree.  Streaming over the texts turns
these samples into matching statistics: for every position, another place that
begins alike and the length of the match.  Long matches link all places of a
string, and all but the earliest place in the corpus are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import covered, text_blocks, window_starts
from .passages import Unit, recurring_ranges, removed_mask

MATCH_BYTES = 100
GRAM_BYTES = 16


#: Symbols are bytes above a text end and the end of the sequence; seven fit in one integer.
_TEXT_END, _FIRST_BYTE = 1, 2
_PACKED, _SYMBOL_BITS = 7, 9


def _packed(symbols: np.ndarray) -> np.ndarray:
    """The next seven symbols from every position, and from the end of the sequence, as one integer."""
    padded = np.concatenate([symbols, np.zeros(_PACKED, np.int64)])
    keys = np.zeros(len(symbols) + 1, np.int64)
    for k in range(_PACKED):
        keys = keys << _SYMBOL_BITS | padded[k:k + len(keys)]
    return keys


def suffix_order(packed: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by doubling the sorted prefixes.

    Only suffixes that still tie with others are sorted again.
    """
    n, span = len(packed) - 1, _PACKED
    order = np.argsort(packed[:-1])
    new = np.diff(packed[order], prepend=-1) != 0
    ranks = np.zeros(n + 1, np.int64)
    rows = np.arange(n)
    while True:
        ranks[order[rows]] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))[rows]
        rows = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(rows):
            return order
        tied = order[rows]
        keys = ranks[tied] * (n + 1) + ranks[np.minimum(tied + span, n)]
        again = np.argsort(keys)
        order[rows] = tied[again]
        new[rows] = np.diff(keys[again], prepend=-1) != 0
        span *= 2


class RunIndex:
    """A run-length compressed Burrows-Wheeler transform, sampled at its run ends.

    For each run it holds the position of the suffix at its head, that of the
    suffix sorted just before, which ends the previous run, and the number of
    symbols both share.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        packed = _packed(symbols)
        order = suffix_order(packed)
        transform = np.where(order > 0, symbols[order - 1], 0)
        runs = np.flatnonzero(np.diff(transform, prepend=-1))
        heads, ends = order[runs], order[np.maximum(runs - 1, 0)]
        shared = np.zeros(len(runs), np.int64)
        for step, codes in ((_PACKED, packed), (1, np.append(symbols, 0))):
            alike = np.flatnonzero(heads != ends)
            while len(alike):
                alike = alike[codes[heads[alike] + shared[alike]] == codes[ends[alike] + shared[alike]]]
                shared[alike] += step
        by_place = np.argsort(heads)
        self.heads, self.ends, self.shared = heads[by_place], ends[by_place], shared[by_place]

    def matching_statistics(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix sorted before the one at each position, and how many symbols they share.

        From one sampled position to the next both suffixes move on together,
        so the match gets shorter by one symbol at each step.
        """
        run = np.searchsorted(self.heads, positions, "right") - 1
        steps = positions - self.heads[run]
        return self.ends[run] + steps, self.shared[run] - steps


def find_later_matches(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Byte ranges of each text covered by strings that start earlier.

    Texts come in corpus order; earlier means in an earlier text or further
    left in the same one.
    """
    block = next(text_blocks(pa.array(texts, pa.binary()), max_bytes=1 << 62))
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    symbols = np.full(len(block.data) + len(block), _TEXT_END, np.int64)
    symbols[np.arange(len(text)) + text] = block.data.astype(np.int64) + _FIRST_BYTE
    starts = window_starts(block.offsets, length)
    places = starts + text[starts]

    sources, shared = RunIndex(symbols).matching_statistics(places)
    string = np.arange(len(symbols))
    string[places] = np.where(shared >= length, sources, places)
    while not np.array_equal(string, further := string[string]):
        string = further
    earliest = np.zeros_like(string)
    earliest[string[places[::-1]]] = places[::-1]
    later = starts[earliest[string[places]] != places]
    edges = np.diff(covered(later, length, len(block.data)).astype(np.int8), prepend=0, append=0)
    # A range never runs on into the next text.
    cuts = block.offsets[1:-1]
    inside = cuts[np.cumsum(edges)[cuts] * (edges[cuts] == 0) == 1]
    begins = np.sort(np.concatenate([np.flatnonzero(edges == 1), inside]))
    ends = np.sort(np.concatenate([np.flatnonzero(edges == -1), inside]))
    owner = np.searchsorted(block.offsets, begins, "right") - 1
    ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
    for text, begin, end in zip(owner, begins - block.offsets[owner], ends - block.offsets[owner]):
        ranges[text].append((begin, end))
    return ranges


def drop_repeated_bytes(docs: DataFrame, length: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one.  Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the bytes left.  Null texts are empty.  Ids must
    be unique.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    unit = Unit(words=False, window=length, gram=min(GRAM_BYTES, length))
    ranges = recurring_ranges(plain, unit, lambda texts, copies: find_later_matches(texts, length), once_kept=True)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                kept, removed, spans = [], [], []
                for i, found in enumerate(batch.column(2).slice(block.first, len(block)).to_pylist()):
                    data = block.data[block.offsets[i]:block.offsets[i + 1]]
                    mask = removed_mask(found, len(data))
                    kept.append(data[~mask].tobytes())
                    removed.append(int(mask.sum()))
                    spans.append(int((np.diff(mask.astype(np.int8), prepend=0) == 1).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(block.offsets)), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return plain.join(ranges, "id", "left").mapInArrow(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
