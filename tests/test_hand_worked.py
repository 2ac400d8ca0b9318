"""Hand-worked cases: preparation, fallback, champion choice and metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from groupcast.operators import micromodels as mm
from groupcast.operators.panel import Panel
from groupcast.operators.selection import champion, with_ranks
from groupcast.plans.renewal import forecast_units
from groupcast.settings import RunSettings
from tests.builders import feed_rows, month

RUN_TS = dt.datetime(2024, 4, 5, 8, 0)
SETTINGS = RunSettings(cutoff=dt.date(2024, 4, 1), horizon=2, valid_months=3, min_length=10, lookback=6, budget_case=2024040, run_ts=RUN_TS)


def _case_rows():
    lines = []
    for k in range(12):  # A: 2023-04 .. 2024-03
        y, m = divmod(2023 * 12 + 3 + k, 12)
        lines.append(dict(PnL_Line="A", month=dt.date(y, m + 1, 1), exp=100, ren=80))
    lines += [
        dict(PnL_Line="A", month=month(2024, 4), exp=200, ren=999),
        dict(PnL_Line="A", month=month(2024, 5), exp=100, ren=999),
        dict(PnL_Line="A", month=month(2024, 6), exp=100, ren=0),
        dict(PnL_Line="B", month=month(2023, 6), exp=10, ren=5),
        dict(PnL_Line="B", month=month(2024, 4), exp=40, ren=0),
        dict(PnL_Line="C", month=month(2024, 1), exp=10, ren=6),
        dict(PnL_Line="C", month=month(2024, 3), exp=10, ren=9),
        dict(PnL_Line="C", month=month(2024, 4), exp=50, ren=0),
        dict(PnL_Line="D", month=month(2024, 4), exp=30, ren=0),
        dict(PnL_Line="E", month=month(2024, 3), exp=10, ren=15),
        dict(PnL_Line="E", month=month(2024, 5), exp=20, ren=0),
        dict(PnL_Line="F", month=month(2024, 2), exp=0, ren=5),
        dict(PnL_Line="F", month=month(2024, 3), exp=10, ren=None),
        dict(PnL_Line="F", month=month(2024, 4), exp=10, ren=0),
        dict(PnL_Line="G", finregion_2016=None, month=month(2024, 3), exp=10, ren=5),
        dict(PnL_Line="G", finregion_2016=None, month=month(2024, 4), exp=10, ren=0),
    ]
    return lines


@pytest.fixture(scope="module")
def panel(spark):
    return Panel(feed_rows(spark, _case_rows()), [SETTINGS])


def test_axis(panel):
    axis = panel.axis.orderBy("t").collect()
    assert len(axis) == 14
    assert axis[0]["Renewal_Month"] == month(2023, 4)
    assert {r["act_max_t"] for r in axis} == {12}


def test_series_numbering_and_counts(panel):
    rows = {r["PnL_Line"]: (r["uID"], r["hist_cnt"]) for r in panel.series.collect()}
    assert rows == {"A": (1, 12), "B": (2, 1), "C": (3, 2), "D": (4, None), "E": (5, 1), "F": (6, 2), "G": (7, 1)}


def test_dense_lengths(panel):
    lengths = {r["uID"]: r["n"] for r in panel.arrays.collect()}
    assert lengths == {1: 12, 2: 10, 3: 3, 5: 1, 6: 2}
    assert {r["uID"] for r in panel.modelled.collect()} == {1, 2}


def test_published_rows(panel):
    forecasts = {1: 0.8, 2: 1.2}
    fits = panel.arrays.withColumn(
        "fits",
        F.when(F.col("uID").isin(1, 2), F.array(
            F.struct(
                F.lit("Stub").alias("model"),
                F.lit(0.1).alias("rmse"),
                F.lit("ok").alias("status"),
                F.array_repeat(F.when(F.col("uID") == 1, F.lit(forecasts[1])).otherwise(F.lit(forecasts[2])), F.col("horizon")).alias("fc"),
            )
        )),
    )
    rows = forecast_units(fits).collect()
    got = {(r["PnL_Line"], r["Renewal_Month"]): round(r["Renewal"], 9) for r in rows}
    assert got == {
        ("A", month(2024, 4)): 160.0,
        ("A", month(2024, 5)): 80.0,
        ("B", month(2024, 4)): 0.0,
        ("C", month(2024, 4)): 25.0,
        ("E", month(2024, 5)): 0.0,
        ("F", month(2024, 4)): 0.0,
    }
    assert {r["RunDate"] for r in rows} == {RUN_TS}
    assert {r["BudgetCase"] for r in rows} == {2024040}


def test_future_renewals_change_nothing(spark):
    changed = [dict(line, ren=12345) if line["month"] >= month(2024, 4) else line for line in _case_rows()]
    a = Panel(feed_rows(spark, _case_rows()), [SETTINGS]).monthly
    b = Panel(feed_rows(spark, changed), [SETTINGS]).monthly
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _fit(model, rmse):
    return F.struct(F.lit(model).alias("model"), F.lit(rmse).cast("double").alias("rmse"), F.lit("ok").alias("status"), F.array(F.lit(0.5)).alias("fc"))


@pytest.mark.parametrize(
    "scores, winner",
    [
        ((0.10, 0.10, 0.20), "ARIMA"),
        ((None, 0.30, 0.20), "Theta"),
        ((None, float("nan"), None), None),
        ((float("inf"), 0.3, 0.3), "Prophet"),
    ],
)
def test_champion_choice(spark, scores, winner):
    fits = F.array(*[_fit(m, s) for m, s in zip(["ARIMA", "Prophet", "Theta"], scores)])
    row = spark.range(1).select(champion(fits).alias("c"), with_ranks(fits).alias("r")).first()
    assert (row["c"]["model"] if row["c"] else None) == winner
    ranks = [f["model_rnk"] for f in row["r"]]
    assert ranks.count(1) == (1 if winner else 0)
    for s, rank in zip(scores, ranks):
        if s is None or math.isnan(s) or math.isinf(s):
            assert rank is None


def test_metrics_and_text(spark):
    labels = [1, 0, 1, 0, 1, 0, 0, 0]
    preds = [1, 0, 0, 0, 1, 0, 0, 0]
    df = spark.createDataFrame([("0", y, p) for y, p in zip(labels, preds)], "partition_id string, HasDiabetes int, prediction int")
    m = mm.partition_metrics(df).first()
    assert m["mae"] == pytest.approx(0.125) and m["mse"] == pytest.approx(0.125)
    assert m["r2"] == pytest.approx(7 / 15)
    report = mm.evaluation_report(mm.partition_metrics(df)).first()["partition_metadata"]
    assert report == '{"num_rows":8,"metrics":{"MAE":"0.12","MSE":"0.12","R2":"0.47"}}'


def test_two_decimal_text_is_exact_binary_half_even(spark):
    vals = [0.125, 2.675, 0.375, -0.5, None, 1.005]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(mm.two_decimal_text(F.col("x"))).collect()]
    assert got == ["0.12", "2.67", "0.38", "-0.50", None, "1.00"]


def test_constant_labels_and_small_partitions(spark):
    df = spark.createDataFrame(
        [("a", 1, 1), ("a", 1, 1), ("b", 0, 1), ("b", 0, 1), ("c", 1, 0)], "partition_id string, HasDiabetes int, prediction int"
    )
    r2 = {r["partition_id"]: r["r2"] for r in mm.partition_metrics(df).collect()}
    assert r2 == {"a": 1.0, "b": 0.0, "c": None}
