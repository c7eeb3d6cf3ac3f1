"""Whiten vectors: project them on the leading eigenvectors of their covariance, each scaled to variance one.

The entries are first rounded down to multiples of 1/steps and kept as whole numbers, and equal vectors count once for the
covariance. Spark sums the centred products in parts; only a matrix with one row per dimension reaches the driver.

Eigenvalues are found by slicing the spectrum. The signs of the pivots in an LDLᵀ factorisation of the covariance minus a
shift say how many eigenvalues lie above that shift. Halving an interval by such counts isolates one eigenvalue after the
other, Rayleigh quotient iteration then closes in on it with its vector, and a last count confirms its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import Staging

#: Entries beyond this size count as this size, so that sums stay exact.
LARGEST = float(1 << 31)


def whole_vector(vector: Column, steps: int) -> Column:
    """The vector in whole steps, rounded down; NULL if it is empty or has an entry that is missing or not finite."""
    numbers = vector.cast("array<double>")
    bad = F.exists(numbers, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(numbers, lambda c: F.floor(F.least(F.greatest(c * steps, F.lit(-LARGEST)), F.lit(LARGEST))))
    return F.when((F.size(numbers) > 0) & ~bad, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame, part, size: int) -> np.ndarray:
    """The sum over all vectors of what part gives for a matrix of them, an array of size numbers.

    Each task adds up its own; Spark then adds the tasks' results, number by number.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(b["x"])).ravel() for b in batches if b.num_rows), np.zeros(size))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total, pa.float64())], ["place", "value"])

    out = np.zeros(size)
    for row in vectors.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        out[row[0]] = row[1]
    return out


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than shift: the positive pivots of an LDLᵀ factorisation.

    The largest entry left decides the next pivot. Off the diagonal it makes a pair, which has one of either sign.
    """
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, others = np.abs(np.diag(rest)), np.abs(np.triu(rest, 1))
        i = int(diagonal.argmax())
        if diagonal[i] >= 0.6404 * others.max(initial=0.0):
            if diagonal[i] == 0:
                break
            chosen = [i]
            count += rest[i, i] > 0
        else:
            chosen = list(np.unravel_index(others.argmax(), others.shape))
            count += 1
        left = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(left, chosen)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = (rest + rest.T) / 2
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues above zero, at most count of them in falling order, and their unit vectors as columns.

    Each vector's largest entry is positive. Equal eigenvalues get orthogonal vectors.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(1).max(initial=0.0))
    close = 64 * np.finfo(float).eps * scale
    values, vectors = [], np.zeros((size, 0))
    for k in range(min(count, size)):
        low, high = 0.0, scale + close
        if above(matrix, close * size) <= k:
            break
        start = np.random.default_rng(k).normal(size=size)
        while True:
            middle = (low + high) / 2
            if above(matrix, middle) > k:
                low = middle
            else:
                high = middle
            alone = above(matrix, low) == k + 1 and above(matrix, high) == k
            if not alone and high - low > close:
                continue
            value, vector = _rayleigh(matrix, (low + high) / 2, start, vectors, close)
            # Counted on both sides, the value found is number k + 1 in falling order.
            if above(matrix, value - 8 * close) > k >= above(matrix, value + 8 * close):
                break
            if high - low <= close:
                raise ArithmeticError(f"eigenvalue {k + 1} can't be told from its neighbours")
        values.append(value)
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, close: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors already found."""
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + close) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        # The first steps keep their shift, so that they turn to the eigenvalue nearest to it.
        if step > 2:
            shift = value
        if step > 3 and np.linalg.norm(matrix @ vector - value * vector) <= close:
            break
    return value, vector


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening, in steps. identity_error is the largest entry of the whitened covariance minus the identity."""

    steps: int
    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values, a column per component."""
        return (x - np.array(self.sums, float) / self.n) @ self.directions / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of each vector times n from the sums; None beyond 64 bits."""
        sums = np.array(self.sums, object)
        largest = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
        if largest**2 * len(sums) < 1 << 63:
            return ((self.n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - sums) ** 2).sum(1)
        return [int(v) if v < 1 << 63 else None for v in exact]


def fit(df: DataFrame, vector: str = "embedding", components: int = 4, steps: int = 256) -> Whitening | None:
    """Fit on each distinct vector of df once; None without any.

    Vectors that are missing, empty or hold a missing or infinite entry take no part. All others need the same length.
    Directions in which the vectors don't vary are no components, so there may be fewer than asked for.
    """
    staging = Staging(df.sparkSession, "whitening")
    vectors = staging.write(df.select(whole_vector(F.col(vector), steps).alias("x")).where("x IS NOT NULL").distinct())
    n, shortest, longest = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return None
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} dimensions")
    places = vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    sums = tuple(int(r[1]) for r in sorted(places.agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect()))
    mean = np.array(sums, float) / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _sums(vectors, products, longest**2).reshape(longest, longest) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_eigenpairs(covariance, components)
    fitted = Whitening(steps, n, sums, directions, values, values / max(np.trace(covariance), 1e-300), 0.0)
    k = len(values)

    def checked(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([fitted.project(x), np.ones(len(x))])
        return white.T @ white

    moments = _sums(vectors, checked, (k + 1) ** 2).reshape(k + 1, k + 1) / n
    spread = moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k])
    error = float(np.abs(spread - np.eye(k)).max(initial=0.0))
    return Whitening(steps, n, sums, directions, values, fitted.explained, error)


def whiten(model: Whitening, vector: Column) -> Column:
    """Struct of deviation (see Whitening.deviations) and whitened, the list of values; NULL for vectors that take no part."""

    def run(column: pa.Array) -> pa.Array:
        there = column.drop_null()
        deviation, white = [], []
        if len(there):
            x = _matrix(there)
            deviation, white = model.deviations(x), model.project(x).tolist()
        found = iter(zip(deviation, white))
        rows = [dict(zip(("deviation", "whitened"), next(found))) if ok else None for ok in column.is_valid().to_pylist()]
        return pa.array(rows, pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))

    return F.arrow_udf(run, "struct<deviation: bigint, whitened: array<double>>")(whole_vector(vector, model.steps))
