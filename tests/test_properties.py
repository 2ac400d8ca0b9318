"""Results do not depend on input row order or shuffle settings; laws of the forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from groupcast.operators.panel import Panel
from groupcast.plans.renewal import PUBLISHED_COLS, forecast_rows, renewal_forecast
from groupcast.settings import RunSettings
from groupcast.sources.tables import read_table
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_row_order_and_shuffle_partitions_change_nothing(spark):
    folder = data_dir("odd")
    settings = RunSettings(run_ts=RunSettings().run_ts)
    records = read_table(spark, folder, "renewal_records")
    base = _rows(forecast_rows(Panel(records, [settings]), fitted=False).select(*PUBLISHED_COLS))
    shuffled = records.orderBy(F.rand(3)).repartition(5)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = _rows(forecast_rows(Panel(shuffled, [settings]), fitted=False).select(*PUBLISHED_COLS))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == again


def test_forecast_laws(spark):
    folder = data_dir("sf0.001")
    out = renewal_forecast(spark, folder).cache()
    assert out.filter((F.col("Renewal_rate") < 0) | (F.col("Renewal_rate") > 1)).count() == 0
    assert out.filter(F.abs(F.col("Renewal") - F.col("Renewal_rate") * F.col("expiries")) > 1e-9).count() == 0
    assert out.groupBy("uID", "Renewal_Month").count().filter("count > 1").count() == 0
    assert out.select("RunDate").distinct().count() == 1


def test_multi_case_panel_equals_separate_runs(spark):
    folder = data_dir("sf0.001")
    records = read_table(spark, folder, "renewal_records")
    ts = RunSettings().run_ts
    a = RunSettings(budget_case=1, run_ts=ts)
    b = RunSettings(budget_case=2, cutoff="2024-07-01", horizon=18, run_ts=ts)
    both = forecast_rows(Panel(records, [a, b]), fitted=False).select(*PUBLISHED_COLS)
    for s in (a, b):
        alone = forecast_rows(Panel(records, [s]), fitted=False).select(*PUBLISHED_COLS)
        assert _rows(both.filter(F.col("BudgetCase") == s.budget_case)) == _rows(alone)


def test_fitted_and_standin_forecasts_cover_the_same_rows(spark):
    folder = data_dir("sf0.001")
    records = read_table(spark, folder, "renewal_records")
    settings = RunSettings(run_ts=RunSettings().run_ts)
    panel = Panel(records, [settings])
    fitted = forecast_rows(panel, fitted=True).cache()
    standin = forecast_rows(panel, fitted=False).cache()
    fixed = ["uID", "Renewal_Month", "PnL_Line", "Customer_Type", "expiries", "isPrimaryProduct", "isFreeRevenue", "BudgetCase"]
    assert _rows(fitted.select(*fixed)) == _rows(standin.select(*fixed))
    # Series below the gate fall back identically in both runs.
    short = panel.arrays.filter(F.col("n") < F.col("min_length")).select("uID")
    a = _rows(fitted.join(short, "uID", "left_semi").select(*PUBLISHED_COLS))
    b = _rows(standin.join(short, "uID", "left_semi").select(*PUBLISHED_COLS))
    assert a == b


def test_champion_and_fallback_series_are_disjoint(spark):
    from groupcast.plans.renewal import champion_forecast, fallback_forecast

    folder = data_dir("odd")
    champions = {r[0] for r in champion_forecast(spark, folder).select("uID").distinct().collect()}
    fallbacks = {r[0] for r in fallback_forecast(spark, folder).select("uID").distinct().collect()}
    assert champions and fallbacks and not champions & fallbacks


def test_accuracy_by_model_counts_every_scored_series(spark):
    from groupcast.plans.renewal import accuracy_by_model, ranking_table, standin_table

    panel = Panel(read_table(spark, data_dir("sf0.001"), "renewal_records"), [RunSettings()])
    ranking = ranking_table(standin_table(panel))
    out = accuracy_by_model(ranking, panel)
    assert out.agg(F.sum("series")).first()[0] == ranking.count()
    assert out.agg(F.sum("wins")).first()[0] == ranking.filter("model_rnk = 1").count()
