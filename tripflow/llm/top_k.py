"""Exact search for the vectors with the largest inner product.

Every vector's distances to a fixed set of pivots are computed once.  By the
triangle inequality, the distance between a query and a candidate is at least
the largest difference between their distances to any one pivot.  That bounds
their inner product from above.  Candidates are evaluated in the order of these
bounds until no bound left can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 2048


def whole_vectors(vectors: DataFrame, is_query: Column, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Vectors with each component x turned into floor(scale * x), and whether they are queries.

    Null and empty vectors, and those with a null or non-finite component, are
    left out.  A component too large for a long is an error.
    """
    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        fits = F.abs(x.cast("double") * scale) < float(1 << 63)
        return F.when(fits, scaled).otherwise(F.raise_error(F.lit("a vector component is too large for a long")).cast("long"))

    values = F.transform(vector_col, whole)
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(usable & (F.size(vector_col) > 0))
            .select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("n"), values.alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("is_query")))


def _matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _extremes(matrix: np.ndarray) -> tuple[int, int]:
    return int(matrix.min()), int(matrix.max())


def _search(query: np.ndarray, query_bounds: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray,
            distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best candidates of one query: positions and scores, ties to the smaller id."""
    nearest = np.abs(distances - query_bounds).max(axis=1)
    own_norm = (query.astype(float) ** 2).sum()
    # The margin outweighs any rounding of the distances.
    bounds = (own_norm + norms - nearest ** 2) / 2 + 1 + 1e-12 * (own_norm + norms)
    bounds[ids == own] = -np.inf
    order = np.argsort(-bounds)
    order = order[:len(order) - np.count_nonzero(ids == own)]
    best, scores, at, step = order[:0], vectors[:0, 0], 0, 4 * k
    while at < len(order) and (len(best) < k or bounds[order[at]] >= scores[-1]):
        fresh = order[at:at + step]
        best, scores = np.concatenate([best, fresh]), np.concatenate([scores, vectors[fresh] @ query])
        ranks = np.lexsort((ids[best], -scores))[:k]
        best, scores, at, step = best[ranks], scores[ranks], at + step, 2 * step
    return best, scores


def _measure(batches: Iterator[pa.RecordBatch], pivots: dict[int, list[list[int]]]) -> Iterator[pa.RecordBatch]:
    """Add each vector's distances to the pivots of its length."""
    for batch in batches:
        vectors = [np.array(vector, float) for vector in batch.column(2).to_pylist()]
        distances = [np.sqrt(((np.array(pivots.get(len(v), [v]), float) - v) ** 2).sum(axis=1)) for v in vectors]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distances, pa.list_(pa.float64()))], [*batch.schema.names, "distances"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products with the other vectors.

    Columns ``query_id``, ``rank`` from 1, the id and ``score``; ties go to the
    smaller id.  Components are compared as whole numbers, floor(scale * x), so
    scores are exact; one that does not fit a long is an error.  Vectors of another length than the query's are no
    candidates, nor are rows with the query's own id.  Queries and candidates
    meet in blocks of bounded size, and each pair of blocks returns at most
    ``k`` rows per query.
    """
    whole = whole_vectors(vectors, is_query, scale, id_col, vector_col).checkpoint()
    n_rows, n_queries = whole.agg(F.count("*"), F.count_if("is_query")).first()
    pivots: dict[int, list[list[int]]] = {}
    for row in whole.orderBy(F.xxhash64("id"), "id").select("n", "vector").limit(PIVOTS).collect():
        pivots.setdefault(row.n, []).append(row.vector)
    measured = whole.mapInArrow(lambda batches: _measure(batches, pivots),
                                "id long, n int, vector array<long>, is_query boolean, distances array<double>")
    blocks, query_blocks = ceil(n_rows / CANDIDATES_PER_BLOCK) or 1, ceil(n_queries / QUERIES_PER_BLOCK) or 1

    def block_of(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def all_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = measured.select("*", block_of(blocks).alias("block")).select("*", all_blocks(query_blocks).alias("query_block"))
    queries = (measured.filter("is_query").select("*", block_of(query_blocks).alias("query_block"))
               .select("*", all_blocks(blocks).alias("block")))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            ids, rows, distances = np.asarray(candidates["id"]), _matrix(candidates["vector"], np.int64), _matrix(candidates["distances"], float)
            norms = (rows.astype(float) ** 2).sum(axis=1)
            wanted = _matrix(queries["vector"], np.int64)
            if rows.shape[1] * max(map(abs, _extremes(rows))) * max(map(abs, _extremes(wanted))) >= 1 << 63:
                rows, wanted = rows.astype(object), wanted.astype(object)  # exact at any size, but slow
            for own, query, near in zip(queries["id"].to_pylist(), wanted, _matrix(queries["distances"], float)):
                best, scores = _search(query, near, own, ids, rows, norms, distances, k)
                found.append((np.full(len(best), own), ids[best], scores.astype(np.int64)))
        columns = [np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in (zip(*found) if found else [(), (), ()])]
        return pa.table(dict(zip(["query_id", "id", "score"], columns)))

    keys = ["n", "block", "query_block"]
    found = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
