"""Whitened vectors: leading principal components, each scaled to variance one.

Tasks add up the vectors, then the products of their deviations from the mean, so
only one matrix of dimensions by dimensions reaches the driver. There Householder
reflections make it tridiagonal, bisection with Sturm counts finds the leading
eigenvalues, and inverse iteration their vectors; vectors of close eigenvalues are
made orthogonal to each other. The components are broadcast and the vectors
projected on them.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfs.llm.vector_search import whole_vectors
from tallyfs.session import ship_package

BATCH_ROWS = 512
# A component with a smaller share of the largest variance is rounding noise.
LEAST_VARIANCE = 1e-10
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with matrix = q @ tridiagonal @ q.T."""
    a, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = -np.copysign(np.sqrt(v @ v), v[0])
        v[0] -= length
        size = v @ v
        if size == 0:
            continue
        rest = a[k + 1:, k + 1:]
        p = rest @ v * (2 / size)
        w = p - v * ((v @ p) / size)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k], a[k + 1, k] = 0, length
        q[:, k + 1:] -= np.outer(q[:, k + 1:] @ v, v) * (2 / size)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of ``at``."""
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / EPS)
    pivot, below = diagonal[0] - at, np.zeros(len(at), int)
    for i in range(len(diagonal)):
        if i:
            pivot = diagonal[i] - at - off[i - 1] ** 2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, all found by one bisection."""
    beside = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    wanted = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, (diagonal - beside).min()), np.full(count, (diagonal + beside).max())
    width = EPS * max(np.abs(low).max(), np.abs(high).max())
    while (high - low).max() > 2 * width:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        right = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchange."""
    n = len(diagonal)
    d, above, second, x = [*map(float, diagonal)], [*map(float, off), 0.0], [0.0] * n, [*map(float, right)]
    for i in range(n - 1):
        low, here, beyond = float(off[i]), d[i], above[i]
        if abs(low) > abs(here):
            d[i], above[i], second[i] = low, d[i + 1], above[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i]
            factor = here / low
            d[i + 1], above[i + 1] = beyond - factor * above[i], -factor * second[i]
        else:
            d[i] = here = here if abs(here) > tiny else tiny
            factor = low / here
            d[i + 1] -= factor * beyond
        x[i + 1] -= factor * x[i]
    d[-1] = d[-1] if abs(d[-1]) > tiny else tiny
    for i in reversed(range(n)):
        x[i] -= above[i] * x[i + 1] if i + 1 < n else 0
        x[i] -= second[i] * x[i + 2] if i + 2 < n else 0
        x[i] /= d[i]
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix in falling order, and their unit
    vectors as columns. The largest entry of each vector is positive."""
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / EPS)
    random, vectors = np.random.default_rng(1), []
    for i, value in enumerate(values):
        x = random.normal(size=len(diagonal))
        close = [vectors[j] for j in range(i) if values[j] - value < 1e-3 * norm]
        for _ in range(5):
            x = _solve(diagonal - value, off, x / np.abs(x).max(), EPS * norm)
            x /= np.abs(x).max()
            for other in close * 2:
                x -= other * (other @ x)
            x /= np.sqrt(x @ x)
        vectors.append(x)
    out = q @ np.array(vectors).T
    return values, out * np.sign(out[np.abs(out).argmax(axis=0), range(out.shape[1])])


def _batches(batches, scale: float):
    """(batch, whole vectors) without those that take no part."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            values, valid = whole_vectors(part.column("vector"), scale)
            yield part.filter(pa.array(valid)), values[valid]


def _sums(rows: DataFrame, scale: float) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum in every dimension."""
    def add(batches):
        n, total = 0, []
        for _, values in _batches(batches, scale):
            part = [int(x) for x in values.astype(np.int64).sum(axis=0)]
            total += [0] * (len(part) - len(total))
            total[:len(part)] = [a + b for a, b in zip(total, part)]
            n += len(values)
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(range(len(total)), pa.int32()), "n": pa.array([n] * len(total), pa.int64()),
                                          "total": pa.array([*map(Decimal, total)], pa.decimal128(38, 0))})

    found = rows.mapInArrow(add, "dimension int, n long, total decimal(38,0)").groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total")).orderBy("dimension").collect()
    return (found[0].n if found else 0), [int(r.total) for r in found]


def _products(rows: DataFrame, prepare, scale: float) -> np.ndarray:
    """The sum of x.T @ x over all batches, x being what ``prepare`` makes of one.

    Each task adds up one matrix. These are added in two steps, so that no task reads
    more than about the square root of their number.
    """
    def multiply(batches):
        total = None
        for _, values in _batches(batches, scale):
            x = prepare(values)
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"matrix": pa.array([total.tobytes()], pa.binary())})

    def add(batches):
        total = None
        for batch in batches:
            for matrix in batch.column(0):
                part = np.frombuffer(matrix.as_py())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"matrix": pa.array([total.tobytes()], pa.binary())})

    parts = rows.mapInArrow(multiply, "matrix binary")
    groups = max(1, int(parts.rdd.getNumPartitions() ** 0.5))
    total = parts.repartition(groups).mapInArrow(add, "matrix binary").repartition(1).mapInArrow(add, "matrix binary").first()
    flat = np.frombuffer(total.matrix)
    return flat.reshape(int(len(flat) ** 0.5), -1)


def _deviations(centred: np.ndarray, n: int, left: list[int]) -> pa.Array:
    """The exact sum over all dimensions of (n * x - left)^2 for every row x."""
    whole, largest = centred.astype(np.int64), n * (int(np.abs(centred).max(initial=0)) + 1)
    if largest ** 2 * len(left) < 1 << 63:
        return pa.array(((n * whole - np.array(left)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((n * whole.astype(object) - np.array(left, object)) ** 2).sum(axis=1)
    return pa.array([Decimal(x) for x in exact], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, count: int = 8, scale: float = 1024, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Project every vector on the ``count`` leading principal components of all of
    them, each divided by its standard deviation.

    Components of vectors count as ``floor(scale * x)``; 1 leaves whole numbers as they
    are. Covariances have divisor n. Vectors that are null, empty or hold null or
    non-finite components take no part; shorter ones end in zeros. Every other row
    counts, repeated ones too. Components without variance are left out, so vectors
    that are all equal, or none, give no rows.

    Returns a row for each vector and component: vec_id, component (from 1), n,
    deviation (exact sum over dimensions of (n * x - sum)^2), whitened, explained
    (the component's share of all variance) and identity_error (the largest
    difference of the whitened vectors' covariance from the identity).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    n, sums = _sums(rows, scale)
    if not n:
        return spark.createDataFrame([], schema)
    # deviations from a whole number near the mean are whole, so their products add up exactly
    near = np.array([s // n for s in sums], float)
    left = [s % n for s in sums]
    rest = np.array([s / n for s in left])

    def centred(values, by=near):
        out = np.tile(-by, (len(values), 1))
        out[:, :values.shape[1]] += values
        return out

    covariance = _products(rows, centred, scale) / n - np.outer(rest, rest)
    variances, axes = leading_components(covariance, count)
    used = variances > max(LEAST_VARIANCE * variances[0], 0)
    if not used.any():
        return spark.createDataFrame([], schema)
    explained, shares = variances[used] / np.trace(covariance), axes[:, used] / np.sqrt(variances[used])
    shared = spark.sparkContext.broadcast((near, rest, shares))

    def project(values):
        near, rest, shares = shared.value
        return (centred(values, near) - rest) @ shares

    error = float(np.abs(_products(rows, project, scale) / n - np.eye(len(explained))).max())

    def emit(batches):
        k = len(explained)
        for part, values in _batches(batches, scale):
            if not len(values):
                continue
            row = np.repeat(np.arange(len(values)), k)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(values))),
                 pa.array(np.full(len(row), n)), _deviations(centred(values), n, left).take(pa.array(row)), pa.array(project(values).ravel()),
                 pa.array(np.tile(explained, len(values))), pa.array(np.full(len(row), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(emit, schema)
