"""Whiten embeddings along principal components found from an exact polynomial.

Components become whole numbers, so the scatter matrix of all vectors is exact.
Its characteristic polynomial is computed modulo many primes, each by reduction to
Hessenberg form, and put together by Chinese remaindering.  All its roots are real;
the signs of its coefficients after a shift therefore tell exactly how many roots
are larger than the shift, and halving intervals by that count isolates each root
to any precision.  A few steps of inverse iteration in long decimals give the null
vector that belongs to each root.

Spark adds up the scatter matrix and spreads the primes over its tasks.  Only
matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal, localcontext
from functools import lru_cache
from math import isqrt
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
SCALE = 64
#: Roots are known to this fraction of the largest possible one, as a power of two.
ROOT_BITS = 96
#: Digits of the decimals that null vectors are computed with.
DIGITS = 50

_RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    values = F.col(vector_col).cast("array<double>")
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(whole & (F.size(vector_col) > 0)).select(id_col, values.alias("vector"))


def _whole_numbers(column: pa.Array, scale: int) -> Iterator[np.ndarray]:
    """floor(scale * x) of all components, one matrix per run of vectors with the same length."""
    lengths = np.diff(np.asarray(column.offsets))
    values = np.floor(scale * np.asarray(column.flatten()))
    if len(values) and np.abs(values).max() >= 1 << 62:
        raise ValueError("a component is too large for a whole number of 64 bits")
    at = 0
    for run in np.split(lengths, np.flatnonzero(np.diff(lengths)) + 1):
        if len(run):
            yield values[at:at + run.sum()].astype(np.int64).reshape(len(run), -1)
            at += run.sum()


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    if int(np.abs(rows).max()) ** 2 * len(rows) < 1 << 53:
        exact = rows.astype(float)
        return (exact.T @ exact).astype(np.int64).astype(object)
    exact = rows.astype(object)
    return exact.T @ exact


def _added_up(vectors: DataFrame, products: Callable[[pa.Array], Iterator[np.ndarray]], kind: str) -> dict[int, np.ndarray]:
    """Sums of square matrices over all vectors, by their size; each task adds up its own first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for matrix in products(batch.column(0)):
                totals[len(matrix)] = totals.get(len(matrix), 0) + matrix
        for size, matrix in totals.items():
            i, j = np.triu_indices(size)
            values = pa.array([Decimal(v) for v in matrix[i, j]] if kind != "double" else matrix[i, j], pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), values], ["size", "i", "j", "value"])

    rows = (vectors.select("vector").mapInArrow(run, f"size long, i long, j long, value {kind}")
            .groupBy("size", "i", "j").agg(F.sum("value").alias("value")).collect())
    found = {size: np.zeros((size, size), float if kind == "double" else object) for size in {row.size for row in rows}}
    for row in rows:
        found[row.size][row.i, row.j] = found[row.size][row.j, row.i] = row.value if kind == "double" else int(row.value)
    return found


def _with_ones(rows: np.ndarray) -> np.ndarray:
    """A first column of ones, so that products also hold the number of rows and the columns' sums."""
    return np.concatenate([np.ones((len(rows), 1), rows.dtype), rows], axis=1)


def primes_below(top: int) -> Iterator[int]:
    """Primes under ``top``, from the largest down."""
    small = np.arange(2, isqrt(top) + 1)
    for p in range(2, isqrt(isqrt(top)) + 1):
        small = small[(small % p > 0) | (small == p)]
    for n in range(top - 1, 1, -1):
        if (n % small[small * small <= n]).all():
            yield n


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo the prime ``p`` of the characteristic polynomial, constant first."""
    h = np.array(matrix % p, np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    path = np.ones(size, np.int64)  # products of the entries below the diagonal
    for m in range(size):
        path[:m] = path[:m] * h[m, m - 1] % p
        found[m + 1, 1:] = found[m, :-1]
        earlier = (path[:m] * h[:m, m] % p)[:, None] * found[:m] % p
        found[m + 1] = (found[m + 1] - h[m, m] * found[m] % p - earlier.sum(axis=0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients for a matrix of integers without negative eigenvalues, constant first."""
    size, trace = len(scatter), int(np.trace(scatter))
    # The coefficients' sizes add up to the product of 1 + eigenvalue, largest when all are equal.
    bound, primes, together = 2 * (trace // size + 2) ** size, [], 1
    for p in primes_below(1 << 31):
        primes.append(p)
        together *= p
        if together > bound:
            break

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [primes[k] for k in batch.column(0).to_pylist()]
            found = [polynomial_modulo(scatter, p).tolist() for p in own]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["p", "found"])

    total = [0] * (size + 1)
    for row in spark.range(len(primes)).mapInArrow(run, "p long, found array<long>").collect():
        others = together // row.p
        weight = others * pow(others, -1, row.p)
        total = [(t + weight * c) % together for t, c in zip(total, row.found)]
    return [t - together if 2 * t > together else t for t in total]


def largest_roots(polynomial: list[int], k: int) -> list[Decimal]:
    """The ``k`` largest roots, repeated ones each time, of a polynomial with real roots only.

    Each is given slightly too high, by at most two of its last units, and never exactly.
    """
    size = len(polynomial) - 1
    top = abs(polynomial[-2]) + 1  # the sum of the roots
    shift = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << shift * (size - power) for power, c in enumerate(polynomial)]

    @lru_cache(maxsize=None)
    def above(at: int) -> int:
        """How many roots are larger: the changes of sign after shifting the polynomial."""
        c = list(scaled)
        for i in range(size):
            for j in range(size - 1, i - 1, -1):
                c[j] += at * c[j + 1]
        signs = [x > 0 for x in c if x]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    found = []
    for rank in range(1, k + 1):
        low, high = -1, 1 << (top << shift).bit_length()
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if above(middle) < rank else (middle, high)
        found.append((Decimal(high) + Decimal("0.5")) / (1 << shift))
    return found


def null_vectors(scatter: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each root, one per column, all at right angles."""
    size, found = len(scatter), []
    for root in roots:
        rows = np.array([[Decimal(int(v)) for v in row] for row in scatter], object)
        rows[np.arange(size), np.arange(size)] -= root
        order = np.arange(size)
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
            rows[[k, pivot]], order[[k, pivot]] = rows[[pivot, k]], order[[pivot, k]]
            rows[k + 1:, k] /= rows[k, k]
            rows[k + 1:, k + 1:] -= np.multiply.outer(rows[k + 1:, k], rows[k, k + 1:])
        random = Random(len(found))
        vector = np.array([Decimal(random.randrange(1, 1 << 32)) for _ in range(size)], object)
        for _ in range(4):
            vector = vector[order]
            for k in range(1, size):
                vector[k] -= rows[k, :k] @ vector[:k]
            for k in range(size - 1, -1, -1):
                vector[k] = (vector[k] - (rows[k, k + 1:] @ vector[k + 1:] if k + 1 < size else 0)) / rows[k, k]
            vector = vector / (vector @ vector).sqrt()
            for other in found:
                vector = vector - (vector @ other) * other
            vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return np.array(found, float).reshape(len(found), size).T


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector along the ``components`` widest principal components, each scaled to variance 1.

    One row per vector and ``component`` (from 1, widest first): id, number of fitted
    vectors ``n``, ``deviation`` (squared distance from the mean times n squared,
    exact), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, how far the covariance of all whitened vectors is from the
    identity.  Entries are compared as whole numbers, floor(scale * x).

    Vectors that are null, empty or hold null or non-finite entries are left out.
    Directions without any variance are no components, so that fewer vectors than
    dimensions give fewer components, and equal vectors give no rows.  Vectors of
    different lengths raise an error.
    """
    spark, usable = vectors.sparkSession, _usable(vectors, id_col, vector_col)
    schema = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, {_RESULT}"
    sums = _added_up(usable, lambda column: (_products(_with_ones(rows)) for rows in _whole_numbers(column, scale)), "decimal(38,0)")
    if len(sums) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(size - 1 for size in sums)}")
    if not sums:
        return spark.createDataFrame([], schema)
    products = next(iter(sums.values()))
    n, totals = int(products[0, 0]), products[0, 1:]
    scatter = n * products[1:, 1:] - np.multiply.outer(totals, totals)  # n * n times the covariance
    polynomial = characteristic_polynomial(spark, scatter)
    rank = len(scatter) - next(power for power, c in enumerate(polynomial) if c)
    with localcontext(prec=DIGITS):
        roots = largest_roots(polynomial, min(components, rank))
        directions = null_vectors(scatter, roots)
        explained = np.array([float(root / int(np.trace(scatter))) for root in roots])
        # Rows are n times too far from the mean, and so are the roots' square roots.
        directions = directions / np.array([float(root.sqrt()) for root in roots])

    def centred(rows: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact."""
        fits = n * int(np.abs(rows).max()) + max(map(abs, totals)) < 1 << 62
        return n * rows - totals.astype(np.int64) if fits else n * rows.astype(object) - totals

    def whitened(rows: np.ndarray) -> np.ndarray:
        return rows.astype(float) @ directions

    def deviations(rows: np.ndarray) -> pa.Array:
        if int(abs(rows).max()) ** 2 * rows.shape[1] < 1 << 63:
            return pa.array((rows * rows).sum(axis=1).astype(np.int64)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(v) for v in (rows.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))

    def spread(column: pa.Array) -> Iterator[np.ndarray]:
        for rows in _whole_numbers(column, scale):
            values = _with_ones(whitened(centred(rows)))
            yield values.T @ values

    covariance = np.zeros((1, 1))
    if len(roots):
        both = next(iter(_added_up(usable, spread, "double").values())) / n
        covariance = both[1:, 1:] - np.multiply.outer(both[0, 1:], both[0, 1:]) - np.eye(len(roots))
    identity_error = float(np.abs(covariance).max())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            at = 0
            for rows in _whole_numbers(batch.column(1), scale):
                rows = centred(rows)
                each = np.repeat(np.arange(len(rows)), k)
                columns = [batch.column(0).slice(at, len(rows)).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                           pa.array(np.full(len(each), n)), deviations(rows).take(pa.array(each)), pa.array(whitened(rows).ravel()),
                           pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), identity_error))]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])
                at += len(rows)

    return usable.mapInArrow(run, schema)
