"""Count what every order of a set of text filters would remove, and what it would cost.

Which filters a document fails is a mask of bits.  A mask settles the outcome of
every step of every order, so it stands for one very large integer whose 64-bit
fields hold the counts that the document adds to each step.  Adding up these
integers adds up all fields at once: none can reach its neighbour before there
are 2**63 documents.  Each task adds up its own documents, and one integer per
task and part is all that is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
#: The filters' letters; the bit of a mask is the letter's place here.
FILTERS = "ABCDE"
#: What is counted at each step.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
#: A task hands its sums on when it holds those of more parts than this.
PARTS_HELD = 500

_REPORT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS) + ", shapley long"


def _bit(condition: Column, letter: str) -> Column:
    return F.when(condition, 1 << FILTERS.index(letter)).otherwise(0)


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``part``, the ``mask`` of filters it fails, ``good`` and ``toxic``.

    A: under 200 words; B: fewer than half of the words are distinct; C: over
    2 % of the characters are A-Z; D: holds one of ``#$%&*|``; E: a smaller
    ``doc_id`` has the same text.  A null text counts as empty and a null source
    as ''.  Documents without an id fail E never.  A document is good or toxic if
    any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, SEPARATORS), "").alias("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    own = (_bit(F.size("words") < 200, "A") + _bit(2 * F.size(F.array_distinct("words")) < F.size("words"), "B")
           + _bit(100 * capitals > 2 * F.length("text"), "C") + _bit(F.col("text").rlike("[#$%&*|]"), "D"))
    measured = words.select("doc_id", "part", own.alias("own"), F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()

    # Joining on the text's digest and the id spreads even a text that a third of all documents share.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (measured.join(firsts, ["digest", "doc_id"], "left").join(marked, "doc_id", "left")
            .select("part", (F.col("own") + _bit(repeated, "E")).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


class StepCounters:
    """The large integers of masks, and back: an array over orders, steps and ``COUNTS``."""

    def __init__(self, n_filters: int) -> None:
        self.orders = list(permutations(range(n_filters)))
        self._bits = 1 << np.array(self.orders)
        self._packed: dict[tuple[int, bool, bool], int] = {}

    def packed(self, mask: int, good: bool, toxic: bool) -> int:
        """What one such document adds to all steps."""
        found = self._packed.get((mask, good, toxic))
        if found is None:
            fails = (self._bits & mask) > 0
            failed = np.cumsum(fails, axis=1)
            removed = fails & (failed == 1)
            outcome = (failed == 0, removed, fails & ~removed, self._bits == mask, removed & good, removed & toxic)
            fields = np.stack(outcome, axis=2).astype("<i8")
            found = self._packed[mask, good, toxic] = int.from_bytes(fields.tobytes(), "little")
        return found

    def to_bytes(self, total: int) -> bytes:
        return total.to_bytes(8 * len(COUNTS) * self._bits.size, "little")

    def unpack(self, total: int) -> np.ndarray:
        return np.frombuffer(self.to_bytes(total), "<i8").reshape(*self._bits.shape, len(COUNTS))

    def report(self, part: str, total: int, letters: str) -> pa.RecordBatch:
        """All steps of all orders for one part."""
        counts = self.unpack(total)
        orders = np.array(self.orders)
        removed = counts[:, :, COUNTS.index("removed")]
        shapley = np.array([removed[orders == f].sum() for f in range(orders.shape[1])])[orders]
        n, steps = orders.size, orders.shape[1]
        names = np.repeat(["".join(letters[f] for f in order) for order in self.orders], steps)
        columns = [pa.array([part] * n), pa.array(names.tolist()), pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))),
                   *(pa.array(counts[:, :, k].ravel()) for k in range(len(COUNTS))), pa.array(shapley.ravel())]
        return pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *COUNTS, "shapley"])


def audit(masks: DataFrame, letters: str = FILTERS) -> DataFrame:
    """Counts per part, order of the filters and step, zeros included.

    ``masks`` has the columns of :func:`failure_masks`.  ``kept`` documents pass
    this step and all before; ``removed`` ones fail here first; ``redundant`` ones
    fail here but were gone already; ``unique_fails`` fail this filter only;
    ``good_lost`` and ``toxic_lost`` are the labelled ones among the removed.
    ``shapley`` adds up what the step's filter removes over all orders.
    """
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, totals = StepCounters(len(letters)), {}

        def sums() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(map(counters.to_bytes, totals.values()), pa.binary())],
                                              ["part", "total"])

        for batch in batches:
            for part, mask, good, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                totals[part] = totals.get(part, 0) + counters.packed(mask, good, toxic)
                if len(totals) > PARTS_HELD:
                    yield sums()
                    totals.clear()
        yield sums()

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, current, total = StepCounters(len(letters)), None, 0
        for batch in batches:
            for part, packed in zip(batch.column(0), batch.column(1)):
                part = part.as_py()
                if current is not None and part != current:
                    yield counters.report(current, total, letters)
                    total = 0
                current, total = part, total + int.from_bytes(packed.as_buffer(), "little")
        if current is not None:
            yield counters.report(current, total, letters)

    sums = masks.select("part", "mask", "good", "toxic").mapInArrow(add_up, "part string, total binary")
    return sums.repartition("part").sortWithinPartitions("part").mapInArrow(merge, _REPORT)
