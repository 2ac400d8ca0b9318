"""The boosted-tree classifier learns, handles missing values and survives storage."""

from __future__ import annotations

import tracemalloc

import numpy as np

from groupcast.operators import boosting as B


def _data(n, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 8))
    logit = 2.0 * X[:, 0] - 1.5 * X[:, 2] + X[:, 3] * X[:, 4]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    X[rng.random((n, 8)) < 0.05] = np.nan
    return X, y


def test_beats_majority_class_on_held_out_rows():
    X, y = _data(6000)
    lo, hi = np.nanmin(X[:4000], 0), np.nanmax(X[:4000], 0)
    model = B.fit(X[:4000], y[:4000], lo, hi, B.BoostParams(rounds=40))
    acc = (model.predict(X[4000:]) == y[4000:]).mean()
    majority = max(y[4000:].mean(), 1 - y[4000:].mean())
    assert acc > majority + 0.1


def test_artefact_round_trip_scores_identically():
    X, y = _data(1500, seed=2)
    lo, hi = np.nanmin(X, 0), np.nanmax(X, 0)
    model = B.fit(X, y, lo, hi, B.BoostParams(rounds=10))
    blob = model.to_bytes()
    assert blob[:2] == b"PK"  # a NumPy archive, not a pickle
    again = B.Ensemble.from_bytes(blob)
    assert np.array_equal(again.predict_proba(X), model.predict_proba(X))


def test_depth_is_bounded():
    X, y = _data(3000, seed=4)
    model = B.fit(X, y, np.nanmin(X, 0), np.nanmax(X, 0), B.BoostParams(rounds=5, max_depth=3))
    # A tree of depth 3 has at most 15 nodes.
    assert len(model.feature) <= 5 * 15


def test_constant_label_predicts_that_class():
    X, _ = _data(200, seed=5)
    model = B.fit(X, np.ones(200), np.nanmin(X, 0), np.nanmax(X, 0), B.BoostParams(rounds=5))
    assert model.predict(X).min() == 1


def test_scaling_with_zero_range_divides_by_one():
    X = np.array([[3.0, 1.0], [3.0, 2.0]])
    assert np.array_equal(B.scale(X, np.array([3.0, 1.0]), np.array([3.0, 2.0])), np.array([[0.0, 0.0], [0.0, 1.0]]))


def test_memory_stays_a_small_multiple_of_the_rows():
    X, y = _data(100_000, seed=4)
    lo, hi = np.nanmin(X, 0), np.nanmax(X, 0)

    def peak(work):
        tracemalloc.start()
        try:
            return work(), tracemalloc.get_traced_memory()[1] / X.nbytes
        finally:
            tracemalloc.stop()

    model, fitting = peak(lambda: B.fit(X, y, lo, hi, B.BoostParams(rounds=2)))
    _, scoring = peak(lambda: model.margin(X))
    assert fitting < 3.5 and scoring < 2.5
