"""Find passages that recur anywhere in a corpus and take them out of documents.

All windows of a fixed size are grouped by their anchor, the hash of the
smallest short gram inside them.  Equal windows have equal anchors, so only
stretches of text whose anchor occurs twice can hold a repeat.  Neighbouring
windows with one anchor form a stretch; equal stretches are examined once,
and one text of each goes to the task that has all others of its anchor.  A
stretch that shares neither what lies before its anchor nor what lies after it
with another has no window in common with any, and is not examined.

Grams that many texts share come last in the choice of anchors.  A window that
reaches beyond a widespread passage then has an anchor outside it, so texts do
not gather around the passage only because it stands in different surroundings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import Block, RangeHash, anchors, find_words, text_blocks, window_starts
from .components import written

#: Texts examined together in one task's memory; an anchor's texts stay together.
CHUNK_BYTES = 1 << 20
#: A gram is common when a block of texts holds it this often.  At most so many
#: are used; they steer which texts are examined together, not what is found.
COMMON_IN_BLOCK = 12
MOST_COMMON = 100_000
_MARKS = 1 << 22


@dataclass(frozen=True)
class Unit:
    """What a window counts: words or bytes; ``gram`` units make an anchor."""

    words: bool
    window: int
    gram: int

    def hashes(self, block: Block) -> tuple[RangeHash, np.ndarray]:
        """Range hashes over the block's units and where each text's units begin."""
        if self.words:
            words = find_words(block)
            return words.sequence_hash(), words.bounds
        return block.byte_hash(), block.offsets


def common_grams(docs: DataFrame, unit: Unit) -> np.ndarray:
    """Hashes of the grams that recur most within blocks of texts, ``MOST_COMMON`` at most."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                hashes, bounds = unit.hashes(block)
                starts = window_starts(bounds, unit.gram)
                grams, counts = np.unique(hashes(starts, starts + unit.gram), return_counts=True)
                often = counts >= COMMON_IN_BLOCK
                yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["gram", "n"])

    counted = written(docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "common-grams")
    # Eight levels for each doubling of the count: few rows, whatever the size of the corpus.
    level = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for row in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > MOST_COMMON:
            break
        least = row.level
    if least is None:
        return np.zeros(0, np.uint64)
    return counted.filter(level >= least).select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64)


def _marks(common: np.ndarray) -> np.ndarray:
    """A table that tells common grams by the low bits of their hash.

    Some other grams share those bits, which does no harm: equal grams are
    treated alike everywhere.
    """
    marks = np.zeros(_MARKS, np.uint64)
    marks[common & np.uint64(_MARKS - 1)] = 1
    return marks


def _stretches(block: Block, unit: Unit, marks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, end (in units of the text), anchor, digest and two contexts of each stretch.

    A context is a short hash of the anchor's gram with what lies before or after it.
    Of any window, at least half of what is not the gram lies on one side, so equal
    windows share one of the contexts.  A stretch without a window that reaches so
    far takes its digest instead.
    """
    hashes, bounds = unit.hashes(block)
    starts = window_starts(bounds, unit.window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none, none
    grams = np.arange(bounds[-1] - unit.gram + 1)
    gram_hashes = hashes(grams, grams + unit.gram)
    order = gram_hashes >> np.uint64(1) | marks[gram_hashes & np.uint64(_MARKS - 1)] << np.uint64(63)
    picked = anchors(order, starts, unit.window - unit.gram + 1)
    head = np.flatnonzero(np.diff(picked, prepend=-1))
    first, last = starts[head], starts[np.append(head[1:], len(starts)) - 1]
    text = np.searchsorted(bounds, first, "right") - 1
    end, place, side = last + unit.window, picked[head], (unit.window - unit.gram) // 2
    digest = hashes(first, end)
    before = np.where(place - side >= first, hashes(np.maximum(place - side, 0), place + unit.gram), digest)
    after = np.where(place + unit.gram + side <= end, hashes(place, np.minimum(place + unit.gram + side, bounds[-1])), digest)
    return (text, first - bounds[text], end - bounds[text], gram_hashes[place].view(np.int64), digest.view(np.int64),
            (before >> np.uint64(32)).astype(np.uint32).view(np.int32), (after >> np.uint64(32)).astype(np.uint32).view(np.int32))


def stretches(docs: DataFrame, unit: Unit) -> DataFrame:
    """All stretches of all documents (columns ``id`` and ``text``)."""
    common = common_grams(docs, unit)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _marks(common)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                text, start, end, anchor, digest, before, after = _stretches(block, unit, marks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + block.first)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                     pa.array(anchor), pa.array(digest), pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32))],
                    ["id", "start", "end", "anchor", "digest", "before", "after"])

    return docs.mapInArrow(run, "id long, start int, end int, anchor long, digest long, before int, after int")


def _texts(docs: DataFrame, kinds: DataFrame, unit: Unit) -> DataFrame:
    """The text of one occurrence of each stretch, words separated by one space."""
    wanted = kinds.groupBy(F.col("first.id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "digest", "copies", "first.start", "first.end")).alias("wanted"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lists = batch.column(2).slice(block.first, len(block))
                items, owner = lists.flatten(), np.repeat(np.arange(len(block)), np.diff(np.asarray(lists.offsets)))
                start, end = np.asarray(items.field("start")), np.asarray(items.field("end"))
                if unit.words:
                    words = find_words(block)
                    raw = block.data.tobytes()
                    tokens = [raw[s:e] for s, e in zip(words.starts, words.ends)]
                    texts = [b" ".join(tokens[s:e]) for s, e in zip(start + words.bounds[owner], end + words.bounds[owner])]
                else:
                    raw = block.data.tobytes()
                    texts = [raw[s:e] for s, e in zip(start + block.offsets[owner], end + block.offsets[owner])]
                ids = batch.column(0).slice(block.first, len(block)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [items.field("anchor"), items.field("digest"), items.field("copies"), ids, items.field("start"), pa.array(texts, pa.binary())],
                    ["anchor", "digest", "copies", "id", "start", "text"])

    return docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(
        run, "anchor long, digest long, copies long, id long, start int, text binary")


def _count_by(*keys: str) -> Column:
    """How many rows share the keys."""
    return F.count("*").over(Window.partitionBy(*keys))


Finder = Callable[[list[bytes], np.ndarray], list[list[tuple[int, int]]]]


def recurring_ranges(docs: DataFrame, unit: Unit, find: Finder, once_kept: bool) -> DataFrame:
    """Ranges of units to take out of each document: ``id`` and ``ranges``.

    ``find`` gets texts in corpus order with their numbers of copies and returns the
    ranges that recur in each.  With ``once_kept`` the first occurrence stays:
    ``find`` then judges the first copy of each text, and further copies go whole.
    """
    docs = docs.select(F.col("id").cast("long"), "text").filter("text IS NOT NULL")
    found = written(stretches(docs, unit).withColumn("n", _count_by("anchor")).filter("n > 1").drop("n"), "stretches")
    kinds = (found.groupBy("anchor", "digest")
             .agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "end")).alias("first"),
                  F.min("before").alias("before"), F.min("after").alias("after"))
             .repartition("anchor").withColumn("n_before", _count_by("anchor", "before")).withColumn("n_after", _count_by("anchor", "after")))
    kinds = written(kinds.select("anchor", "digest", "copies", "first", F.expr("n_before > 1 OR n_after > 1").alias("related"))
                    .filter("related OR copies > 1"), "stretch-kinds")

    def examine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _by_anchor(batches):
            part = part.sort_by([("id", "ascending"), ("start", "ascending")])
            ranges = find(part["text"].to_pylist(), np.asarray(part["copies"]))
            columns = [part["digest"].combine_chunks(), pa.array([[{"start": a, "end": b} for a, b in r] for r in ranges], range_list),
                       part["id"].combine_chunks(), part["start"].combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "found", "first_id", "first_start"])

    range_list = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    verdict = "digest long, found array<struct<start: int, end: int>>, first_id long, first_start int"
    open_kinds = kinds.filter("related") if once_kept else kinds
    verdicts = (_texts(docs, open_kinds, unit).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(examine, verdict))
    if once_kept:
        # No window occurs twice within a stretch, so the first of mere copies stays whole.
        nothing = F.array().cast("array<struct<start: int, end: int>>")
        verdicts = verdicts.unionByName(kinds.filter("NOT related").select(
            "digest", nothing.alias("found"), F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start")))
    verdicts = written(verdicts, "stretch-verdicts")
    if once_kept:
        is_first = (F.col("id") == F.col("first_id")) & (F.col("start") == F.col("first_start"))
        whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("end") - F.col("start")).alias("end")))
        hit = F.when(is_first, F.col("found")).otherwise(whole)
    else:
        hit = F.col("found")
    return (found.select("id", "start", "end", "digest").join(verdicts, "digest")
            .select("id", "start", F.explode(hit).alias("hit"))
            .groupBy("id").agg(F.collect_list(F.struct((F.col("start") + F.col("hit.start")).alias("start"),
                                                       (F.col("start") + F.col("hit.end")).alias("end"))).alias("ranges")))


def _by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by anchor into tables of about ``CHUNK_BYTES`` with whole anchors."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        anchor = np.asarray(batch.column(0))
        edges = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] if last is None else last))
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(5)))])
        at = 0
        for edge in edges:
            if size + sizes[edge] - sizes[at] >= CHUNK_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(at, edge - at)])
                held, size, at = [], 0, edge
        held.append(batch.slice(at))
        size, last = size + sizes[-1] - sizes[at], anchor[-1:]
    if held:
        yield pa.Table.from_batches(held)


def removed_mask(ranges: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` units lie in one of the ranges."""
    steps = np.zeros(size + 1, np.int32)
    for span in ranges or ():
        steps[span["start"]] += 1
        steps[span["end"]] -= 1
    return np.cumsum(steps[:-1]) > 0
