"""Forecasters recover simple series with known answers and fail alone."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupcast.operators import forecasters as fc
from groupcast.operators.fitting import fit_one, fit_together
from groupcast.operators.panel import Panel
from groupcast.plans.renewal import forecast_rows, single_model_fits
from groupcast.settings import RunSettings
from groupcast.sources.tables import read_table
from tests.builders import feed_rows
from tests.conftest import data_dir

MODELS = ["ARIMA", "Prophet", "Theta"]


@pytest.mark.parametrize("model", MODELS)
def test_constant_series_forecasts_constant_with_zero_error(model):
    rmse, status, points = fit_one(model, np.full(20, 0.625), 3, 12)
    assert status == "ok" and rmse == 0.0
    assert points == [0.625] * 12


@pytest.mark.parametrize("model", MODELS)
def test_linear_trend_is_extended(model):
    t = np.arange(30, dtype=float)
    y = 0.2 + 0.01 * t
    rmse, status, points = fit_one(model, y, 3, 6)
    assert status == "ok"
    assert rmse < 0.02
    expected = 0.2 + 0.01 * np.arange(30, 36)
    assert np.max(np.abs(np.array(points) - expected)) < 0.03


def test_additive_recovers_yearly_season():
    t = np.arange(48, dtype=float)
    y = 0.5 + 0.1 * np.sin(2 * np.pi * t / 12)
    points = fc.additive(y, 12)
    expected = 0.5 + 0.1 * np.sin(2 * np.pi * np.arange(48, 60) / 12)
    assert np.max(np.abs(points - expected)) < 0.02


def test_arima_order_does_not_depend_on_the_unit():
    rng = np.random.default_rng(7)
    for at in range(60):
        y = np.cumsum(rng.normal(size=24)) if at % 2 else rng.normal(size=24) + 3
        assert fc.arima_order(y) == fc.arima_order(1000 * y) == fc.arima_order(y / 1024)


def test_arima_recovers_ar1():
    rng = np.random.default_rng(7)
    y = np.zeros(300)
    for i in range(1, 300):
        y[i] = 0.7 * y[i - 1] + rng.normal(scale=0.05)
    y = y + 0.5
    p, d, q, constant = fc.arima_order(y)
    assert d == 0 and p + q >= 1
    points = fc.arima(y, 36)
    mean = y.mean()
    # One step ahead follows the AR coefficient; far ahead returns to the mean.
    assert abs(points[0] - (mean + 0.7 * (y[-1] - mean))) < 0.03
    assert abs(points[-1] - mean) < 0.02


def test_arima_differences_a_random_walk():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(scale=0.1, size=120)) + 5
    _, d, _, _ = fc.arima_order(y)
    assert d >= 1


def test_kpss_statistic_separates_level_and_trend():
    rng = np.random.default_rng(1)
    assert fc.kpss_statistic(rng.normal(size=200)) < fc.KPSS_CRITICAL
    assert fc.kpss_statistic(np.arange(200) + rng.normal(size=200)) > fc.KPSS_CRITICAL


@pytest.mark.parametrize("model", MODELS)
def test_too_short_series_fails_alone(model):
    rmse, status, points = fit_one(model, np.array([0.1, 0.2, 0.3]), 3, 12)
    assert rmse is None and points is None and status.startswith("failed")


def test_arima_rejects_rates_that_do_not_fit_decimal():
    y = np.full(15, 0.5)
    y[4] = 12000.0
    rmse, status, _ = fit_one("ARIMA", y, 3, 12)
    assert rmse is None and "DECIMAL" in status
    assert fit_one("Theta", y, 3, 12)[1] == "ok"


@pytest.mark.parametrize("model", MODELS)
def test_zero_filled_and_noisy_series_give_finite_forecasts(model):
    rng = np.random.default_rng(11)
    for n in (7, 10, 13, 24, 40, 70):
        y = np.clip(rng.normal(0.6, 0.3, n), 0, None)
        y[: n // 3] = 0.0
        rmse, status, points = fit_one(model, y, 3, 12)
        if status == "ok":
            assert np.isfinite(rmse) and rmse >= 0 and len(points) == 12 and np.all(np.isfinite(points))


@pytest.mark.parametrize("model", MODELS)
def test_each_gated_series_gets_one_score_and_a_finite_point_per_forecast_month(spark, model):
    lines = read_table(spark, data_dir("sf0.001"), "renewal_records")
    panel = Panel(lines, [RunSettings()])
    gated = {r["uID"]: r["act_max_t"] for r in panel.modelled.select("uID", "act_max_t").collect()}
    rows = single_model_fits(panel, model).collect()
    assert sorted(r["uID"] for r in rows if r["kind"] == "RMSE") == sorted(gated)
    points = [(r["uID"], r["t"]) for r in rows if r["kind"] == "point"]
    assert sorted(points) == sorted((uid, last + step) for uid, last in gated.items() for step in range(1, 13))
    assert all(math.isfinite(r["value"]) for r in rows)
    # The order in which lines arrive changes nothing.
    shuffled = single_model_fits(Panel(lines.repartition(5).orderBy(F.xxhash64("record_id")), [RunSettings()]), model).collect()
    assert sorted(map(str, rows)) == sorted(map(str, shuffled))


def test_series_that_cannot_be_fitted_has_only_an_empty_score(spark):
    """Two made-up series of twelve months; the rates of B are too large for ARIMA's DECIMAL(7,3) input."""
    months = [dt.date(2023, 4 + k, 1) if k < 9 else dt.date(2024, k - 8, 1) for k in range(12)]
    lines = [dict(PnL_Line=line, month=m, exp=1, ren=ren) for line, ren in (("A", 1), ("B", 20000)) for m in months]
    lines += [dict(PnL_Line=line, month=dt.date(2024, 4, 1), exp=10) for line in "AB"]
    panel = Panel(feed_rows(spark, lines), [RunSettings()])
    rows = single_model_fits(panel, "ARIMA").collect()
    assert [(r["kind"], r["t"], r["value"]) for r in rows if r["uID"] == 2] == [("RMSE", None, None)]
    assert len([r for r in rows if r["uID"] == 1]) == 13
    assert {r["PnL_Line"] for r in forecast_rows(panel, fitted=True).collect()} == {"A", "B"}


def test_orders_share_their_regressions(monkeypatch):
    """Two long autoregressions serve all orders, and series of one length share the additive model's weights."""
    y = np.random.default_rng(3).random(40)
    fc.additive(y[::-1], 12)
    solved, solve = [], np.linalg.lstsq
    monkeypatch.setattr(np.linalg, "lstsq", lambda *args, **named: solved.append(1) or solve(*args, **named))
    fc.arima(y, 12)
    assert 0 < len(solved) <= 2 + 9
    solved.clear()
    fc.additive(y, 12)
    assert not solved


def _made_up_series(n: int) -> np.ndarray:
    """Made-up rates of ``n`` months: noise, random walks, gaps, constants, straight lines, a last change and a rate too large for ARIMA."""
    rng = np.random.default_rng(n)
    ys = np.clip(rng.normal(0.6, 0.25, (40, n)), 0, None)
    ys[:8] = np.abs(np.cumsum(rng.normal(0, 0.1, (8, n)), axis=1) + 1)
    ys[8:12, : n // 3] = 0.0
    ys[12:16] *= rng.random((4, n)) > 0.5
    ys[16], ys[17], ys[18] = 0.5, 0.0, np.linspace(0.1, 0.9, n)
    ys[19, :-1], ys[20, 0] = 0.25, 12000.0
    return ys


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("n", [3, 4, 6, 10, 13, 24, 51])
def test_series_fitted_together_get_the_fits_they_get_alone(model, n):
    ys = _made_up_series(n)
    with np.errstate(all="ignore"):
        together = fit_together(model, ys, 3, 12)
        alone = [fit_one(model, y, 3, 12) for y in ys]
        assert fit_together(model, ys[::-1], 3, 12) == together[::-1]
    for (rmse, status, points), (own_rmse, own_status, own_points) in zip(together, alone):
        assert status == own_status
        if status == "ok":
            assert [rmse, *points] == pytest.approx([own_rmse, *own_points], rel=1e-9, abs=1e-11)
        else:
            assert rmse is None and points is None


def test_most_series_are_fitted_together(monkeypatch):
    """One call for each order serves all series, so few of them are regressed on their own."""
    solved, solve = [], np.linalg.lstsq
    monkeypatch.setattr(np.linalg, "lstsq", lambda *args, **named: solved.append(1) or solve(*args, **named))
    fits = fit_together("ARIMA", np.random.default_rng(5).random((200, 40)), 3, 12)
    assert all(status == "ok" for _, status, _ in fits)
    assert len(solved) < 200
