"""Whitening against NumPy's own solver and exact integer sums; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupcast.llm import whitening


@pytest.mark.parametrize("size", [1, 5, 40])
@pytest.mark.parametrize("kind", ["spread", "equal", "clustered", "steep", "singular"])
def test_eigenpairs_are_exact_to_double_precision(size, kind):
    rng = np.random.default_rng(size)
    half = size // 2
    values = {
        "spread": rng.exponential(size=size) + 0.1,
        "equal": np.ones(size),
        "clustered": np.r_[np.full(half, 3.0), np.ones(size - half)] * (1 + 1e-9 * rng.normal(size=size)),
        "steep": 10.0 ** -np.linspace(0, 12, size),
        "singular": np.r_[np.full(size - half, 3.0), np.zeros(half)],
    }[kind]
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    covariance = (turn * values) @ turn.T
    covariance = (covariance + covariance.T) / 2
    found, vectors = whitening.eigenpairs(covariance)
    assert np.all(np.diff(found) <= 0)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(covariance @ vectors - vectors * found).max() < 2e-15 * np.abs(found).max() * max(size, 4)


def test_whitened_vectors(spark):
    """Repeated vectors count once in the fit; a vector with a null and a null vector take no part."""
    rng = np.random.default_rng(1)
    listed = np.floor(rng.normal(size=(300, 6)) * [50, 30, 20, 20, 5, 1]).astype(int) + 10**6
    listed = np.concatenate([listed, listed[:1].repeat(200, axis=0)]).tolist()
    table = spark.createDataFrame([*enumerate(listed), (900, None), (901, [None] * 6)], "n long, whitened array<long>")
    rows = whitening.whiten(table, F.col("whitened"), components=4).collect()
    assert sorted(row["row"]["n"] for row in rows) == list(range(500))
    different = np.array(sorted(set(map(tuple, listed))))
    count, sums = len(different), [int(x) for x in different.sum(axis=0)]
    values, vectors = np.linalg.eigh(np.cov(different.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (np.array(listed) - different.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])
    found = np.array([row["whitened"] for row in sorted(rows, key=lambda row: row["row"]["n"])])
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-8
    for row in rows:
        assert row["n"] == count
        assert row["deviation"] == sum((count * x - total) ** 2 for x, total in zip(listed[row["row"]["n"]], sums))
        assert row["explained"] == pytest.approx(values[:4] / values.sum(), rel=1e-10)
        assert row["identity_error"] < 1e-10


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 1]), (2, [5, 3]), (3, [5])], "id long, vector array<long>")
    rows = whitening.whiten(table, F.col("vector")).collect()
    assert all(len(row["whitened"]) == 2 and row["whitened"][1] == 0 and row["identity_error"] < 1e-12 for row in rows)
    same = whitening.whiten(table.where("id = 1"), F.col("vector")).first()
    assert list(same["whitened"]) == [0, 0] and same["deviation"] == 0 and list(same["explained"]) == [0, 0]
    huge = spark.createDataFrame([(1, [2**61]), (2, [0])], "id long, vector array<long>")
    assert [row["deviation"] for row in whitening.whiten(huge, F.col("vector")).collect()] == [None, None]
    assert whitening.whiten(table.limit(0), F.col("vector")).count() == 0


def test_steps_of_unusable_vectors(spark):
    table = spark.createDataFrame([([0.5, -0.01],), (None,), ([float("nan")],), ([float("inf")],), ([None],), ([],)], "v array<float>")
    assert [row[0] for row in table.select(whitening.steps_of(F.col("v"), 64, 100)).collect()] == [[132, 99], None, None, None, None, []]
