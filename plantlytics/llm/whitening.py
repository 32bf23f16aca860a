"""Whitening of embeddings with principal components found by contour integration.

The covariance is summed over all vectors on the cluster; only a matrix of the vectors'
own dimension reaches the driver.  There, eigenvalues are not computed one after another:
an interval of the eigenvalue axis is encircled in the complex plane, and the solutions
of a few shifted systems on that circle, weighted as a quadrature, keep just the
eigenvectors whose eigenvalues lie inside.  A Rayleigh-Ritz step reads the components from that
subspace.  The inertia of the matrix, shifted to both ends of an interval, says how many
eigenvalues it holds, so none can be missed unnoticed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table

#: Entries are rounded down to multiples of 1 / GRID, which keeps all sums exact.
GRID = 64
#: Whole numbers stay above zero with this added to them.
OFFSET = 1_000_000
COMPONENTS = 32
QUADRATURE_POINTS = 8
#: Eigenvalues that one contour may hold.
PER_INTERVAL = 12
#: Eigenvalues below this share of the trace are rounding errors of zero.
ZERO_SHARE = 1e-13
LARGEST_ENTRY = 2.0 ** 40


def eigenvalues_above(matrix: np.ndarray, at: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``at``.

    By the law of inertia these are the positive pivots of the shifted matrix.  The pivot
    is the largest entry of the diagonal, or, where that is too small to divide by, the
    block around the largest other entry, which has one positive and one negative eigenvalue.
    """
    a = matrix - at * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        i = int(diagonal.argmax())
        others = np.abs(np.triu(a, 1))
        p, q = divmod(int(others.argmax()), len(a))
        if diagonal[i] == 0 and others[p, q] == 0:
            return positive
        pivot = [i] if diagonal[i] >= 0.6404 * others[p, q] else [p, q]
        positive += 1 if len(pivot) == 2 else int(a[i, i] > 0)
        rest = np.delete(np.arange(len(a)), pivot)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivot)] @ np.linalg.solve(
            a[np.ix_(pivot, pivot)], a[np.ix_(pivot, rest)])
    return positive


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    n = len(matrix)
    angles, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(0.5j * np.pi * (angles + 1))  # the upper half; the lower one gives the conjugate
    middle, radius = (low + high) / 2, (high - low) / 2
    size = min(n, 2 * count + 2)
    draw = np.random.default_rng(11)
    while True:
        basis, last = draw.standard_normal((n, size)), np.inf
        while True:
            projected = np.zeros_like(basis)
            for turn, weight in zip(turns, weights):
                solved = np.linalg.solve((middle + radius * turn) * np.eye(n) - matrix, basis.astype(complex))
                projected += 0.5 * weight * radius * (turn * solved).real
            basis, _ = np.linalg.qr(projected if size < n else basis)
            small = basis.T @ matrix @ basis
            values, mix = np.linalg.eigh((small + small.T) / 2)
            basis = basis @ mix
            held = (values > low) & (values <= high)
            worst = np.abs(matrix @ basis[:, held] - basis[:, held] * values[held]).max(initial=0)
            if worst > last / 2 or size == n:  # rounding is all that is left, or the subspace is too narrow
                break
            last = worst
        if held.sum() == count and worst < 1e-14 * n:
            return basis[:, held]
        if size == n:
            raise ArithmeticError(f"{held.sum()} of {count} eigenvalues found between {low} and {high}")
        size = min(n, 2 * size)


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    There are at most ``most``, fewer if the covariance has a lower rank.
    """
    trace = float(np.trace(covariance))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = covariance / trace  # all eigenvalues lie between 0 and 1
    above = lru_cache(None)(lambda at: eigenvalues_above(matrix, at))
    most = min(most, above(ZERO_SHARE))

    def cut(low: float, high: float, wanted: int) -> float:
        """A place between ``low`` and ``high`` with ``wanted`` eigenvalues above it, or more if some are equal."""
        while high - low > 1e-15 and above(low) != wanted:
            centre = (low + high) / 2
            low, high = (centre, high) if above(centre) >= wanted else (low, centre)
        return low

    high, found, vectors = 1.0 + 1e-9, 0, []
    while found < most:
        low = cut(ZERO_SHARE, high, min(found + PER_INTERVAL, most))
        count = above(low) - found
        vectors.append(_inside(matrix, low, high, count))
        high, found = low, found + count
    basis, _ = np.linalg.qr(np.concatenate([np.zeros((len(matrix), 0)), *vectors], axis=1))
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:most] * trace, (basis @ mix)[:, ::-1][:, :most]


@dataclass(frozen=True)
class Whitening:
    """What maps a vector to its whitened components."""

    n: int
    #: Sum of the fitted vectors' whole numbers, per dimension, without OFFSET.
    sums: np.ndarray
    #: Eigenvalues, falling, and their unit eigenvectors as columns.
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def deviations(self, whole: np.ndarray) -> np.ndarray:
        """n * x - S for rows x."""
        return self.n * whole - self.sums

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return (self.deviations(whole) / self.n) @ (self.vectors / np.sqrt(self.values))


def _dimension(vectors: DataFrame) -> int:
    found = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``row`` (all columns) and ``vector``, the whole numbers of its entries, of the rows that can be whitened.

    Null vectors go, and those with null, non-finite or extreme entries (2 ** 40 and more).
    Of vectors of several lengths those of the commonest one stay.
    """
    fine = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(GRID * c.cast("double")))
    found = rows.where(fine).select(F.struct("*").alias("row"), whole.alias("vector"))
    return found.where(F.size("vector") == _dimension(found))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part) -> np.ndarray | None:
    """Sum over all vectors of ``part(rows)``, an array of a fixed shape, added up in a tree of tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("vector")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64).tobytes()], pa.binary())], names=["sums"])

    sums = vectors.select("vector").mapInArrow(run, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums))
    return None if sums.isEmpty() else sums.treeReduce(np.add)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all rows of ``vectors`` (as ``usable`` returns them); None if there are none.

    Sums and products are of whole numbers and exact up to 2 ** 53, so their order, and a
    lost executor, change nothing.  Vectors are centred at the rounded mean before they
    are multiplied, which leaves only a correction below one half.
    """
    totals = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    if totals is None:
        return None
    n, sums = int(totals[-1]), totals[:-1].astype(np.int64)
    centre = np.round(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(np.float64)
        return (centred.T @ centred).ravel()

    rest = (sums - n * centre) / n
    covariance = _summed(vectors, products).reshape(len(sums), -1) / n - np.outer(rest, rest)
    values, columns = leading_components(covariance, components)
    return Whitening(n, sums, values, columns, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, learnt: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    k = len(learnt.values)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([learnt.apply(x), np.ones(len(x))])
        return (white.T @ white).ravel()

    found = _summed(vectors, products).reshape(k + 1, k + 1) / learnt.n
    return float(np.abs(found[:k, :k] - np.outer(found[k, :k], found[k, :k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, learnt: Whitening) -> DataFrame:
    """``row``, ``deviation`` (sum over dimensions of (n*x-S)^2) and ``whitened``, an array with one double per component.

    ``deviation`` is exact; where it takes more than 64 bits it is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _matrix(batch.column("vector"))
            apart = learnt.deviations(whole)
            too_large = (apart.astype(np.float64) ** 2).sum(axis=1) > 9.2e18
            white = learnt.apply(whole)
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array((apart ** 2).sum(axis=1), mask=too_large),
                 pa.ListArray.from_arrays(offsets, white.ravel())], names=["row", "deviation", "whitened"])

    row = vectors.schema["row"].dataType.simpleString()
    return vectors.mapInArrow(run, f"row {row}, deviation long, whitened array<double>")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable embedding and component, with the share of variance that the component explains."""
    vectors = stored(usable(table(spark, folder, "embeddings").select("vec_id", "embedding")).select(
        F.struct("row.vec_id").alias("row"), "vector"), "whole-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    learnt = fit(vectors)
    if learnt is None:
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(e) / learnt.trace) for e in learnt.values]).cast("array<double>")
    return whiten(vectors, learnt).select(
        "row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(learnt.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(vectors, learnt)).alias("identity_error"))
