"""Whitening on small made-up vectors, against covariances in exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from rollcall.llm import whitening

EMBEDDINGS = "vec_id long, embedding array<double>, component int"


def exact_covariance(vectors):
    x = [[math.floor(1024 * value) + 100_000 for value in vector] for vector in vectors.tolist()]
    sums = [sum(column) for column in zip(*x)]
    centred = [[value - Fraction(total, len(x)) for value, total in zip(row, sums)] for row in x]
    places = range(len(sums))
    return x, sums, centred, np.array([[float(sum(row[i] * row[j] for row in centred) / len(x)) for j in places] for i in places])


@pytest.mark.parametrize("scale", [2e5, 1e9])
def test_covariances_stay_exact_beyond_64_bits(spark, scale):
    vectors = np.random.default_rng(1).standard_normal((60, 4))
    vectors[3:5] *= scale
    table = spark.createDataFrame([(i, vector.tolist(), 0) for i, vector in enumerate(vectors)], EMBEDDINGS).repartition(3)
    _, sums, centred, exact = exact_covariance(vectors)
    n, found_sums, found = whitening.covariance(table)
    assert (n, found_sums) == (60, sums) and (found == exact).all()
    deviations = {row.vec_id: row.deviation for row in whitening.whiten(table).collect()}
    want = [sum((60 * value) ** 2 for value in row) for row in centred]
    assert deviations == {i: int(value) if value < 1 << 63 else None for i, value in enumerate(want)}
    assert None in deviations.values() and (deviations[0] is None) == (scale == 1e9)


def test_coordinates_match_exact_covariances(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10)) * 0.1
    vectors[7] = vectors[6]
    odd = [(900, None), (901, []), (902, [1.0] * 9 + [None]), (903, [math.nan] * 10), (904, [-math.inf] + [0.0] * 9), (905, [1.0])]
    rows = [(i if i != 5 else None, vector.tolist()) for i, vector in enumerate(vectors)] + odd
    found = whitening.whiten(spark.createDataFrame([(*row, 0) for row in rows], EMBEDDINGS).repartition(4)).collect()
    assert len(found) == 300 * 8 and sum(row.vec_id is None for row in found) == 8

    x, sums, centred, exact = exact_covariance(vectors)
    n = len(x)
    values, directions = np.linalg.eigh(exact)
    for row in found:
        assert row.n == n and math.isclose(row.explained, values[-row.component] / np.trace(exact), rel_tol=1e-9)
        if row.vec_id is not None:
            assert row.deviation == sum((n * value - total) ** 2 for value, total in zip(x[row.vec_id], sums))
            want = np.array(centred[row.vec_id], float) @ directions[:, -row.component] / math.sqrt(values[-row.component])
            assert math.isclose(abs(row.whitened), abs(want), rel_tol=1e-9, abs_tol=1e-9)


def test_the_whitened_covariance_is_the_identity(spark):
    vectors = np.random.default_rng(5).standard_normal((500, 12)) * np.arange(1, 13) / 50
    found = whitening.whiten(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], EMBEDDINGS)).toPandas()
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    error = np.abs(np.cov(table.T, bias=True) - np.eye(8)).max()
    assert error < 1e-9 and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], 0) for i in range(5)], EMBEDDINGS)
    assert {(row.component, row.deviation, row.whitened, row.explained, row.identity_error)
            for row in whitening.whiten(same).collect()} == {(1, 0, 0.0, 0.0, 0.0), (2, 0, 0.0, 0.0, 0.0)}
    assert whitening.whiten(same.where("false")).count() == 0
