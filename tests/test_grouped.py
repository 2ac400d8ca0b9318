"""The caller's own code per group, forecasts of outside models and their competition; all rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from groupcast.operators.distributions import largest_distance
from groupcast.operators.grouped import apply_ordered, map_groups
from groupcast.operators.panel import Panel
from groupcast.plans import custom_models, outside, renewal
from groupcast.session import scratch_path
from groupcast.settings import RunSettings
from groupcast.sources.tables import SCHEMAS
from tests.builders import feed_rows, month


def test_rows_reach_the_callers_function_in_order(spark):
    """However the input is shuffled; a null is a group of its own, and a group may give no rows."""
    rows = spark.range(300).select(F.when(F.col("id") % 4 != 3, F.col("id") % 4).alias("own"), F.col("id").alias("t"))

    def changes(group):
        if group[0]["own"] != 1:
            yield group[0]["own"], len(group), [row["t"] for row in group] == sorted(row["t"] for row in group)

    for seed in (1, 2):
        found = apply_ordered(rows.orderBy(F.rand(seed)).repartition(5), changes, "own long, n int, ordered boolean", ["own"], ["t"])
        assert sorted(map(tuple, found.collect()), key=str) == [(0, 75, True), (2, 75, True), (None, 75, True)]


def test_large_groups_arrive_in_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")

    def count(key, batches):
        sizes = [len(batch) for batch in batches]
        for size in sizes if key[0] else []:
            yield pd.DataFrame({"own": [key[0]], "size": [size]})

    try:
        rows = spark.range(900).select((F.col("id") % 3).alias("own"), "id")
        found = map_groups(rows, count, "own long, size long", ["own"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for own in (1, 2):
        sizes = [row["size"] for row in found if row["own"] == own]
        assert sum(sizes) == 300 and len(sizes) > 1 and max(sizes) <= 40
    assert not any(row["own"] == 0 for row in found)


@pytest.fixture
def panel(spark):
    """Two series of 20 months with expirations ahead."""
    months = [dt.date(2022 + (7 + at) // 12, (7 + at) % 12 + 1, 1) for at in range(32)]
    lines = [{"month": day, "exp": 100, "ren": 50 + at % 7 if at < 20 else None, "Company": name} for at, day in enumerate(months) for name in ("A", "B")]
    return Panel(feed_rows(spark, lines), [RunSettings(cutoff=months[20])])


def test_one_failing_series_fails_alone(panel):
    def forecast(rates, first, horizon, valid):
        calls = (len(rates), first, horizon, valid)
        if calls != (20, 21, 12, 3):
            raise ValueError(calls)
        return 0.0, [0.25] * (12 if rates[0] else 3)

    rows = outside.custom_fits(panel, "Own", forecast).collect()
    assert len(rows) == 26 and {row["status"] for row in rows} == {"ok"}
    assert sorted(row["t"] for row in rows if row["kind"] == "point") == sorted([*range(21, 33)] * 2)
    best = renewal.forecast_units(outside.with_outside_fits(renewal.standin_table(panel), outside.custom_fits(panel, "Own", forecast)))
    assert {(row["ModelName"], row["Renewal"]) for row in best.collect()} == {("Own", 25.0)}
    failed = outside.custom_fits(panel, "Own", lambda *_: (0.0, [0.5])).collect()
    assert [(row["kind"], row["value"]) for row in failed] == [("RMSE", None)] * 2 and "12 finite rates" in failed[0]["status"]
    rest = renewal.forecast_units(outside.with_outside_fits(renewal.standin_table(panel), outside.custom_fits(panel, "Own", lambda *_: 1 / 0)))
    assert "Own" not in {row["ModelName"] for row in rest.collect()}


def test_unreadable_rows_are_kept_apart(spark, panel):
    first = panel.settings[0].cutoff.isoformat()
    rows = [(uid, name, "RMSE", score) for uid in (1, 2) for name, score in (("good", 0.3), ("odd", 0.1), ("mute", None))]
    rows += [(uid, "good", "21", 0.5) for uid in (1, 2)] + [(1, "good", "22 ", 0.75), (1, "odd", f"{first} 00:00:00", 0.9), (1, "odd", "2024-02-30", 0.9)]
    rows += [(2, "odd", f"{first}T05", 0.9), (2, "mute", first, 1.0)]
    quarantine = scratch_path(spark, "quarantine")
    found = outside.champions_of(spark.createDataFrame(rows, "uID int, ModelName string, t string, retval double"), panel, quarantine)
    best = {(row["uID"], row["Renewal_Month"]): (row["ModelName"], row["Renewal_rate"]) for row in found.collect()}
    start = panel.settings[0].cutoff
    assert len(best) == 24 and best[1, start] == ("good", 0.5) and best[2, start] == ("odd", 0.9)
    assert best[1, (start + dt.timedelta(40)).replace(day=1)] == ("good", 0.75)
    assert [tuple(row) for row in spark.read.parquet(quarantine).collect()] == [(1, "odd", "2024-02-30", 0.9)]


def test_a_partition_without_a_class_has_no_model(spark):
    rows = [(number, *[float(number % 5)] * 7, 30, "0" if number % 2 else "1", int(number % 3 == 0 and number % 2)) for number in range(60)]
    names = ["PatientId", "NumTimesPrg", "PlGlcConc", "BloodP", "SkinThick", "TwoHourSerIns", "BMI", "DiPedFunc", "Age", "partition_id", "HasDiabetes"]
    table = spark.createDataFrame(rows, names)
    models = custom_models.train_custom(table, custom_models.class_means, "v")
    assert [(row["partition_id"], row["num_rows"]) for row in models.collect()] == [("0", 30)]
    scored = custom_models.score_custom(table, models, custom_models.nearer_to_diabetics, custom_models.RESEMBLANCE, pack_bytes=1)
    assert {row["partition_id"] for row in scored.collect()} <= {"0"}
    none = custom_models.score_custom(table, models.limit(0), custom_models.nearer_to_diabetics, custom_models.RESEMBLANCE)
    assert none.count() == 0


def test_distance_of_distributions_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(str(number % 3), float(value), bool(own)) for number, (value, own) in enumerate(zip(rng.integers(0, 40, 900), rng.integers(0, 2, 900)))]
    rows += [("0", None, True), ("0", float("nan"), False), ("one side", 1.0, True), ("nothing", None, None)]
    found = {row["k"]: row for row in largest_distance(spark.createDataFrame(rows, "k string, x double, own boolean"), ["k"], "x", "own").collect()}
    for key in "012":
        left, right = (np.array([x for k, x, own in rows if k == key and own is side and x is not None and x == x]) for side in (True, False))
        gaps = [abs((left <= v).mean() - (right <= v).mean()) for v in range(40)]
        assert found[key]["distance"] == pytest.approx(max(gaps)) and found[key]["n_first"] == len(left)
        assert found[key]["mean_other"] == pytest.approx(right.mean())
    assert found["one side"]["distance"] is None and found["one side"]["mean_first"] == 1.0 and found["nothing"]["n_other"] == 0
