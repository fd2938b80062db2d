"""Group near-duplicate documents by sketches, bands and exact comparison.

A document is the set of its word shingles.  Its sketch has a fixed number of
coordinates.  In round after round every shingle is hashed to a coordinate,
which keeps the least value it has seen, earlier rounds first; late rounds
serve one coordinate each, so that even a tiny set fills all of them.  Two sets
agree in a coordinate with the probability of their Jaccard similarity.

Documents that agree in a whole band of coordinates are candidates.  Equal sets
count as one document.  In each band's bucket, first everyone is compared with
the most central member.  Whoever is still in another group than a fellow
member is then compared with that member too, unless the distances to the central
one or the parities of both sets rule a link out.  Parities tell for each of many
parts of the hash range whether a set has an odd number of shingles there; two
sets differ in at least as many shingles as they have different parities.  Every
link counts only after comparing full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import Block, RangeHash, find_words, mix, text_blocks
from .components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: At a similarity of 0.8, 40 bands of 5 miss about one pair in ten million.
BANDS, BAND_ROWS = 40, 5
#: 64-bit words that hold a set's parities.
PARITY_WORDS = 16

_ROUND_BITS = np.uint64(54)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(block: Block, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's texts, sorted within each text, and their bounds.

    A-Z are folded.  A text with fewer words is one shingle; one without words
    has none.
    """
    words = find_words(block, lower=True)
    counts = words.counts
    n_windows = np.where(counts > 0, np.maximum(counts - words_each + 1, 1), 0)
    first = np.cumsum(n_windows) - n_windows
    text = np.repeat(np.arange(len(block)), n_windows)
    starts = np.repeat(words.bounds[:-1] - first, n_windows) + np.arange(len(text))
    hashes = words.sequence_hash()(starts, np.minimum(starts + words_each, words.bounds[1:][text]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def sketch(hashes: np.ndarray, bounds: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``size`` coordinates per set; sets without members keep a filler."""
    n_sets = len(bounds) - 1
    sketches = np.full(n_sets * size, _NONE)
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    salts = mix(np.arange(2 * size, dtype=np.uint64))
    for turn in range(2 * size):
        if not len(owner):
            break
        values = mix(hashes ^ salts[turn])
        places = (mix(values) % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(sketches, owner * size + places, (np.uint64(turn) << _ROUND_BITS) | (values >> np.uint64(10)))
        open_sets = (sketches.reshape(n_sets, size) == _NONE).any(axis=1)
        if not open_sets[owner].all():
            keep = open_sets[owner]
            owner, hashes = owner[keep], hashes[keep]
    return sketches.reshape(n_sets, size)


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` words per set, with a bit for each part of the hash range that holds an odd number."""
    words = np.zeros((len(bounds) - 1) * PARITY_WORDS, np.uint64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = (hashes >> np.uint64(6) & np.uint64(PARITY_WORDS - 1)).astype(np.int64)
    np.bitwise_xor.at(words, owner * PARITY_WORDS + place, np.uint64(1) << (hashes & np.uint64(63)))
    return words


def _long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def document_sketches(docs: DataFrame, words_each: int, id_col: str, text_col: str) -> DataFrame:
    """Set size, digest of the whole set and band keys (none for empty sets) per document."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(BANDS, dtype=np.uint64))
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, bounds = shingle_sets(block, words_each)
                sizes = np.diff(bounds)
                digests = [RangeHash(codes)(bounds[:-1], bounds[1:]).tobytes() for codes in (hashes, mix(hashes))]
                digest = np.frombuffer(b"".join(digests), np.int64).reshape(2, -1)
                rows = sketch(hashes, bounds)[sizes > 0]
                starts = np.arange(0, rows.size, BAND_ROWS)
                bands = RangeHash(mix(rows.ravel()))(starts, starts + BAND_ROWS) ^ np.tile(salt, len(rows))
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(sizes.astype(np.int64)),
                     pa.array(digest[0]), pa.array(digest[1]), _long_lists(bands, ends)],
                    ["id", "n_shingles", "digest_a", "digest_b", "bands"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, n_shingles long, digest_a long, digest_b long, bands array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, words_each: int, id_col: str, text_col: str) -> DataFrame:
    """Full shingle sets, and their parities, of the documents whose ids are in ``wanted``."""
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(wanted, "id", "left_semi")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, bounds = shingle_sets(block, words_each)
                words = _long_lists(parities(hashes, bounds), np.arange(len(block) + 1) * PARITY_WORDS)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), _long_lists(hashes, bounds), words],
                                                 ["id", "shingles", "parities"])

    return chosen.mapInArrow(run, f"id {chosen.schema['id'].dataType.simpleString()}, shingles array<long>, parities array<long>")


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and parities of two sets leave room for enough shared shingles."""
    total = F.col("n_shingles") + F.col("other_n_shingles")
    differing = sum(F.bit_count(F.get("parities", F.lit(i)).bitwiseXOR(F.get("other_parities", F.lit(i)))) for i in range(PARITY_WORDS))
    return 100 * (total - differing) >= percent * (total + differing)


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the sizes of intersection and union to pairs of ids ``a`` and ``b``."""
    left, right = (sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b") - shared).alias("joint")))


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``percent`` % of their united shingles are
    shared.  ``component_id`` is the least id that links lead to, and ``kept``
    marks the document that bears it.  Documents without words are linked with
    nothing, and rows that share an id with one text are one document.
    """
    sketches = document_sketches(docs, words_each, id_col, text_col).checkpoint()
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = (sketches.filter("n_shingles > 0").groupBy(digest)
               .agg(F.min("id").alias("leader"), F.min_by("bands", "id").alias("bands")).checkpoint())

    members = classes.select(F.col("leader").alias("id"), "n_shingles", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = members.join(sizes, "band").checkpoint()
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    rank = F.struct("weight", (-F.col("id")).alias("order"))
    hubs = members.join(central, "id").groupBy("band").agg(F.max_by(F.struct("id", "n_shingles"), rank).alias("hub"))
    members = members.join(hubs, "band").select("band", "id", "n_shingles", F.col("hub.id").alias("hub"),
                                                F.col("hub.n_shingles").alias("hub_size")).checkpoint()

    sets = _sets_of(docs, members.select("id").distinct(), words_each, id_col, text_col).dropDuplicates(["id"]).checkpoint()
    spokes = members.filter("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    compared = _compare(spokes, sets).checkpoint()
    is_link = 100 * F.col("shared") >= percent * F.col("joint")
    links = compared.filter(is_link).select("a", "b")
    groups = connected_components(links)

    placed = (members.join(groups, "id", "left").join(compared.select(F.col("a").alias("id"), F.col("b").alias("hub"), "shared", "joint"), ["id", "hub"], "left")
              .select("band", "id", "n_shingles", F.coalesce("component", "id").alias("component"),
                      F.when(F.col("id") == F.col("hub"), 0.0).otherwise(1 - F.col("shared") / F.col("joint")).alias("distance")))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    placed = placed.join(split, "band").join(sets.select("id", "parities"), "id").checkpoint()
    other = placed.select("band", *(F.col(c).alias(f"other_{c}") for c in placed.columns if c != "band"))
    reach = 1 - percent / 100 + 1e-9
    open_pairs = (placed.join(other, "band")
                  .filter((F.col("component") < F.col("other_component"))
                          & (F.abs(F.col("distance") - F.col("other_distance")) <= reach) & (F.col("distance") > 0) & (F.col("other_distance") > 0)
                          & _similar_sizes(F.col("n_shingles"), F.col("other_n_shingles"), percent) & _may_be_similar(percent))
                  .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())
    more = _compare(open_pairs, sets).filter(is_link).select("a", "b").checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    leaders = (classes.select(*digest, "leader").join(groups.withColumnRenamed("id", "leader"), "leader", "left")
               .select(*digest, F.coalesce("component", "leader").alias("component")))
    component = F.coalesce("component", "id")
    return (sketches.drop("bands").join(leaders, digest, "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")))
