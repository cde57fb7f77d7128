"""Whitening of embeddings, with covariances from sums of squares alone.

Entries become integers, so every sum is exact in any order. A covariance needs no product of two dimensions: the
variance of the sum of two dimensions exceeds the sum of their variances by twice their covariance (polarisation).
So Spark aggregates the squared centred values of every dimension and of every sum of two, and the driver assembles the
covariance matrix, whose size depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import read_table

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Entries at or beyond this have no exact 64-bit integer and count as not finite.
LARGEST = 2.0 ** 50
# Directions with a smaller share of the variance have none but for rounding.
LEAST_SHARE = 1e-12
# Vectors handled in one step, so that sums of squares of usual values fit 64 bits.
STEP = 1 << 12
SUM = "decimal(38,0)"


class Whitening(NamedTuple):
    """Count and sum of the fitted vectors, the directions of most variance with their variances, and all variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def coordinates(self, integers: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors; zero along directions without variance."""
        centre = [divmod(total, self.n) for total in self.sums]  # whole and rest apart, so that no digit is lost
        centred = (integers - np.array([whole for whole, _ in centre])).astype(float) - [rest / self.n for _, rest in centre]
        scale = np.where(self.variances > 0, self.variances, np.inf)
        return centred @ self.directions / np.sqrt(scale)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that are not null or empty and hold finite values only, as doubles."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(finite & (F.size("embedding") > 0))


def _integers(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and scaled integer vectors of some thousand rows at a time, all of one length."""
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            part = batch.slice(start, STEP)
            values = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part["vec_id"], np.floor(values * SCALE).astype(np.int64) + SHIFT


def _exact(values: np.ndarray, growth: int) -> np.ndarray:
    """``values``, as Python integers if a result ``growth`` times their largest square could pass 64 bits."""
    return values if int(np.abs(values).max(initial=0)) ** 2 * growth < 1 << 62 else values.astype(object)


def _totals(vectors: DataFrame, each: object) -> dict[int, int]:
    """Sums over all tasks of what ``each`` returns for integer vectors: an array of integers, by position."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(each(integers).astype(object) for _, integers in _integers(batches))
        if not isinstance(total, int):  # a task without rows has nothing to add
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(
                [str(value) for value in total])], ["place", "value"])

    found = vectors.mapInArrow(run, "place int, value string").groupBy("place").agg(F.sum(F.col("value").cast(SUM)).alias("total"))
    return {row["place"]: int(row["total"]) for row in found.collect()}


def covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and covariance matrix (divisor n) of the integer vectors; each entry is rounded once.

    Squares are taken of whole distances from the rounded mean. What rounding the mean leaves is corrected exactly.
    """
    totals = _totals(vectors, lambda x: np.concatenate([[len(x)], _exact(x, STEP).sum(0)]))
    if not totals:
        return 0, [], np.zeros((0, 0))
    n, *sums = (totals[place] for place in range(len(totals)))
    size, middle = len(sums), np.array([round(Fraction(total, n)) for total in sums])

    def squares(integers: np.ndarray) -> np.ndarray:
        centred = _exact(integers - middle, 4 * STEP)
        return np.concatenate([np.square(centred).sum(0)] + [
            np.square(centred[:, i:i + 1] + centred[:, i + 1:]).sum(0) for i in range(size - 1)])

    found = _totals(vectors, squares)
    rest = [total - n * int(whole) for total, whole in zip(sums, middle)]
    # n squared times the variance of each dimension and of each sum of two.
    single = [n * found[i] - rest[i] ** 2 for i in range(size)]
    result, place = np.zeros((size, size)), size
    for i in range(size):
        result[i, i] = single[i] / n ** 2
        for j in range(i + 1, size):
            both = n * found[place] - (rest[i] + rest[j]) ** 2
            result[i, j] = result[j, i] = (both - single[i] - single[j]) / (2 * n ** 2)
            place += 1
    return n, sums, result


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The ``components`` directions of most variance; None without vectors. ``vectors`` are usable and of one length."""
    n, sums, matrix = covariance(vectors)
    if not n:
        return None
    variances, directions = np.linalg.eigh(matrix)
    total = float(np.trace(matrix))
    variances = np.where(variances > LEAST_SHARE * total, variances, 0)
    return Whitening(n, sums, directions[:, ::-1][:, :components], variances[::-1][:components], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured over all of them."""
    size = len(model.variances)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(size), np.zeros((size, size))
        for _, integers in _integers(batches):
            found = model.coordinates(integers)
            sums += found.sum(0)
            products += found.T @ found
        values = np.concatenate([sums, products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["place", "value"])

    rows = vectors.mapInArrow(each, "place int, value double").groupBy("place").agg(F.sum("value").alias("total")).collect()
    found = np.zeros(size + size * size)
    found[[row["place"] for row in rows]] = [row["total"] for row in rows]
    means = found[:size] / model.n
    matrix = found[size:].reshape(size, size) / model.n - np.outer(means, means)
    return float(np.abs(matrix - np.diag(model.variances > 0)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector's coordinates along the directions of most variance, scaled to variance 1.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (fitted vectors), ``deviation`` (exact squared distance from the mean, times
    n squared; null if it passes 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``. Along a direction without variance, ``whitened`` and ``explained`` are zero. Null, empty and non-finite
    vectors are left out, as are vectors of another length than most have; rows that repeat count as often as they occur.
    """
    vectors = usable(vectors)
    widths = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    vectors = vectors.where(F.size("embedding") == (widths["width"] if widths else 0))
    model = fit(vectors, components)
    error = identity_error(vectors, model) if model else 0.0

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.variances)
        share = model.variances / (model.total or 1)
        middle = np.array([total // model.n for total in model.sums])
        rest = np.array([total % model.n for total in model.sums])
        for ids, integers in _integers(batches):
            distance = integers - middle
            if (int(np.abs(distance).max(initial=0)) + 1) ** 2 * model.n ** 2 * len(middle) >= 1 << 63:
                distance = distance.astype(object)
            squares = np.square(distance * model.n - rest).sum(1)
            deviation = pa.array([int(value) if value < 1 << 63 else None for value in squares], pa.int64())
            rows = len(integers)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(np.repeat(np.arange(rows), size))), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * size, model.n)), deviation.take(pa.array(np.repeat(np.arange(rows), size))),
                pa.array(model.coordinates(integers).ravel()), pa.array(np.tile(share, rows)), pa.array(np.full(rows * size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(each, """vec_id long, component int, n long, deviation long, whitened double, explained double,
        identity_error double""")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their eight directions of most variance."""
    return whiten(read_table(spark, root, "embeddings"))
