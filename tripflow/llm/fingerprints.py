"""Group documents whose SimHash fingerprints differ in a few bits only.

A fingerprint's 64 bits are cut into 32 segments of two, and the number of set
bits per segment makes a vector.  Two fingerprints differ in at least as many bits
as the Manhattan distance of their vectors.  So vectors of linked fingerprints are
at most ``MOST_BITS`` apart, and since they hold whole numbers, they are equal in
all but ``MOST_BITS`` of any groups of segments.  There is one grid for each choice
of groups to look at, whose cells hold the vectors that agree there: fingerprints
within range of each other meet in a cell of at least one grid, where their bits
are compared.

Equal fingerprints count as one.  Cells of any size are compared in blocks, and
within a block only links that join two groups are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import text_blocks
from .components import connected_components, written

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
#: Fingerprints of one cell that are compared in one task's memory, at most twice as many.
CELL_BLOCK = 4096

#: Four segments, a byte of the packed vector, form a group.  With eight groups,
#: 70 grids look at 32 bits each, and about one in 100,000 unrelated pairs meets.
_GROUPS = 8
_LOW_BITS = 0x5555555555555555
# Ends with a word, however long it is.
_PIECES = re.compile(rb"(?s).{1,1048576}[^\x20\x09-\x0D]*")


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of every run of four words, joined by single spaces, A-Z folded; long texts come in parts.

    A text with fewer words is one shingle; one without words has none.
    """
    held: list[bytes] = []
    hashed = False
    for piece in _PIECES.finditer(text):
        held += piece[0].lower().split()
        if len(held) >= SHINGLE_WORDS:
            joined, lengths = b" ".join(held), np.fromiter(map(len, held), np.int64, len(held))
            ends = np.cumsum(lengths + 1) - 1
            spans = zip((ends - lengths).tolist(), ends[SHINGLE_WORDS - 1:].tolist())
            yield np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(held) - SHINGLE_WORDS + 1)
            held, hashed = held[1 - SHINGLE_WORDS:], True
    if held and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), SEED)], np.uint64)


def fingerprint(text: bytes) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; zero without words."""
    votes, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text):
        votes += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of every document; a null text counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                raw, cuts = block.data.tobytes(), block.offsets.tolist()
                found = [fingerprint(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """The number of set bits of each two-bit segment, packed where the segment was."""
    upper = F.shiftrightunsigned(bits, 1)
    both, either = upper.bitwiseAND(bits).bitwiseAND(F.lit(_LOW_BITS)), upper.bitwiseXOR(bits).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(either)


def _grid_masks(most_bits: int) -> list[int]:
    """Per grid, the bytes of the packed counts that its cells are made of."""
    kept = combinations(range(_GROUPS), _GROUPS - most_bits)
    return [int.from_bytes(bytes(255 * (k in groups) for k in range(_GROUPS)), "little", signed=True) for groups in kept]


def _cell_blocks(classes: DataFrame, most_bits: int) -> DataFrame:
    """Fingerprints that share a cell, as ``block`` and ``fingerprint``; any two of a cell share a block."""
    cells = F.array(*(F.struct(F.lit(k).alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
                      for k, mask in enumerate(_grid_masks(most_bits))))
    members = (classes.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
               .select("fingerprint", F.explode(cells).alias("at")).select("fingerprint", "at.grid", "at.cell"))
    # A fingerprint is in one cell of each grid, so no cell holds more than one in 70 of these rows.
    size = F.count("*").over(Window.partitionBy("grid", "cell"))
    parts = F.ceil(F.col("size") / CELL_BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    return (members.withColumn("size", size).filter("size > 1")
            .select("fingerprint", "grid", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
            .select(F.xxhash64("grid", "cell", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "fingerprint"))


def joining_links(block: np.ndarray, bits: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of close fingerprints of the same block; just enough to connect all that links connect.

    ``block`` is sorted.  Everyone is compared with the next of its block, then with
    the next but one, and so on.
    """
    group = np.arange(len(block))
    left: list[int] = []
    right: list[int] = []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    at, step = np.arange(len(block)), 1
    while True:
        at = at[:np.searchsorted(at, len(block) - step)]
        at = at[block[at] == block[at + step]]
        if not len(at):
            return np.array(left, np.int64), np.array(right, np.int64)
        fresh = at[(np.bitwise_count(bits[at] ^ bits[at + step]) <= most_bits) & (group[at] != group[at + step])]
        for i in fresh.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                group[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        while len(fresh) and (group != group[group]).any():
            group = group[group]
        step += 1


def _links(blocks: DataFrame, most_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of linked fingerprints that connect each block's groups."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(block: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            a, b = joining_links(block, bits.view(np.uint64), most_bits)
            return pa.RecordBatch.from_arrays([pa.array(bits[a]), pa.array(bits[b])], ["a", "b"])

        block = bits = np.zeros(0, np.int64)
        for batch in batches:
            block, bits = np.concatenate([block, np.asarray(batch.column(0))]), np.concatenate([bits, np.asarray(batch.column(1))])
            whole = np.searchsorted(block, block[-1]) if len(block) else 0  # the last block may go on in the next batch
            yield compare(block[:whole], bits[:whole])
            block, bits = block[whole:], bits[whole:]
        yield compare(block, bits)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long").distinct()


def similar_fingerprints(docs: DataFrame, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (a long) and ``component_id``.

    Fingerprints with at most ``most_bits`` (below 8) different bits are linked, and
    ``component_id`` is the least id that links lead to.  Documents without words
    have the fingerprint zero and are linked like any other.  Rows without an id are
    linked too; a group of only such rows has no component id.
    """
    marked = fingerprints(docs, id_col, text_col).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(_links(_cell_blocks(classes, most_bits), most_bits))
    placed = (classes.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = written(placed.join(names, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(placed, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
