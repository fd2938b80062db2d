"""Numpy views of Arrow text columns: words, positional hashes and anchors.

Python workers see texts in Arrow batches.  The helpers here cut a batch into
blocks of a few megabytes and describe all words of a block at once with
arrays, so that no Python code runs per word.  A block's texts lie back to
back in one byte array; ``offsets`` marks where each text starts.

Words are runs of characters other than space and the ASCII controls 9-13.
These separators are single bytes in UTF-8, so words can be found in bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_POSITION_BITS = 28
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), BLOCK_BYTES + 1)
            self.up, self.down = (self._table(base, size) for base in (_ODD, pow(_ODD, -1, 1 << 64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_POWERS = _Powers()


class RangeHash:
    """Hash any range of a sequence of 64-bit codes in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


@dataclass
class Block:
    """Consecutive rows of a batch, ``first`` being the row of the first text."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def byte_hash(self) -> RangeHash:
        return RangeHash(_BYTE_CODE[self.data])


@dataclass
class Words:
    """All words of a block in order: byte range, text number and hash."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sequence_hash(self) -> RangeHash:
        """Hashes of runs of words, whatever separates them."""
        return RangeHash(self.hashes)


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name, whatever its case."""
    taken = {name.lower() for name in taken}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes``; nulls become empty texts.

    A longer text forms a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def find_words(block: Block, lower: bool = False) -> Words:
    """Locate and hash the words of a block; ``lower`` folds A-Z before hashing."""
    data = _LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SEPARATOR[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)])
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    bounds = np.searchsorted(starts, block.offsets)
    text = np.repeat(np.arange(len(block)), np.diff(bounds))
    return Words(starts, ends, text, RangeHash(_BYTE_CODE[data])(starts, ends), bounds)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Where windows of ``size`` items start that lie within one text."""
    room = np.maximum(np.diff(bounds) - size + 1, 0)
    return np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room) + np.arange(room.sum())


def repeated_in_text(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another of the same text, and which equal an earlier one."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return again, later


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Mark the positions below ``total`` that lie in a window starting at ``starts``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0


def anchors(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest hash in each run of ``width`` hashes from ascending ``starts``.

    The leftmost wins a tie, so equal runs choose the same position relative to
    their start wherever they occur.
    """
    if len(hashes) > 1 << _POSITION_BITS:
        # Positions would run into the hash: go through overlapping parts.
        part = (1 << _POSITION_BITS) - width
        groups = np.split(starts, np.searchsorted(starts, np.arange(part, len(hashes), part)))
        return np.concatenate([anchors(hashes[group[0]:group[-1] + width], group - group[0], width) + group[0] for group in groups if len(group)])
    bits = np.uint64(_POSITION_BITS)
    keys = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    least = np.minimum(keys[starts], keys[starts + width - span])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
