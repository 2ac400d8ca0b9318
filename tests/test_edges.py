"""Edge cases: empty history, zero horizon, and the rate rules against plain Python."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from groupcast.functions.columns import renewal_rate, valid_rate
from groupcast.operators.panel import Panel
from groupcast.plans.renewal import PUBLISHED_COLS, forecast_rows
from groupcast.settings import RunSettings
from groupcast.sources.tables import read_table
from tests.conftest import data_dir


def test_case_without_history_publishes_nothing(spark):
    records = read_table(spark, data_dir("sf0.001"), "renewal_records")
    panel = Panel(records, [RunSettings(cutoff=dt.date(2010, 1, 1))])
    assert panel.axis.count() == 0
    assert forecast_rows(panel, fitted=False).select(*PUBLISHED_COLS).count() == 0


def test_zero_horizon_publishes_nothing(spark):
    records = read_table(spark, data_dir("sf0.001"), "renewal_records")
    panel = Panel(records, [RunSettings(horizon=0)])
    assert forecast_rows(panel, fitted=False).count() == 0
    assert panel.axis.count() == panel.bounds.first()["act_max_t"]


def _rate(renewed, expired):
    if expired is None or expired <= 0:
        return 0.0
    return None if renewed is None else renewed / expired


def _valid(rate):
    return rate if rate is not None and not math.isnan(rate) and 0.0 <= rate <= 1.0 else 0.0


units = st.one_of(st.none(), st.integers(min_value=-50, max_value=500))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(units, units), min_size=1, max_size=25))
def test_rate_rules_match_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "renewed bigint, expired bigint")
    got = df.select(
        "renewed", "expired",
        renewal_rate(F.col("renewed"), F.col("expired")).alias("r"),
        valid_rate(renewal_rate(F.col("renewed"), F.col("expired"))).alias("v"),
    ).collect()
    for row in got:
        want = _rate(row["renewed"], row["expired"])
        assert (row["r"] is None and want is None) or math.isclose(row["r"], want)
        assert math.isclose(row["v"], _valid(want))
