"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from groupcast.operators.panel import Panel
from groupcast.plans import renewal
from groupcast.plans.renewal import forecast_rows
from groupcast.settings import STANDIN_MODELS, RunSettings
from groupcast.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _tree(plan: str) -> list[str]:
    return [line for line in plan.split("\n\n")[0].splitlines() if "(" in line]


def test_feed_is_scanned_once_with_pushed_filters_and_pruned_columns(spark):
    plan = _plan(Panel(read_table(spark, data_dir("sf0.001"), "renewal_records"), [RunSettings()]).series_plan)
    assert sum("Scan parquet" in line for line in _tree(plan)) == 1
    assert "LessThan(Renewal_Month,2025-04-01)" in plan and "EqualTo(IsPrimaryProduct,1)" in plan
    scan_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "loaded_at" not in scan_schema and "record_id" not in scan_schema


def test_forecast_joins_only_small_tables_and_never_on_the_series_keys(spark):
    panel = Panel(read_table(spark, data_dir("sf0.001"), "renewal_records"), [RunSettings()])
    plan = _plan(forecast_rows(panel, fitted=False))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan and "SortMergeJoin" not in plan
    join_keys = [line for line in plan.splitlines() if line.startswith(("Left keys", "Right keys"))]
    assert join_keys and not any("PnL_Line" in line for line in join_keys)


def test_eligible_lines_are_a_pushed_down_filter(spark):
    plan = _plan(renewal.eligible_records(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "EqualTo(IsPrimaryProduct,1)" in plan and "Not(EqualTo(Customer_Type,Not Evaluated))" in plan


@pytest.mark.parametrize("job", [renewal.champion_forecast, renewal.fallback_forecast])
def test_choosing_rows_by_forecaster_does_not_compute_the_fits_again(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "array_min" in plan
    assert not [line for line in plan.splitlines() if "ondition" in line.split(":")[0] and "array_min" in line]


def test_forecast_computes_rates_and_scores_of_a_series_once(spark):
    panel = Panel(read_table(spark, data_dir("sf0.001"), "renewal_records"), [RunSettings()])
    plan = _plan(forecast_rows(panel, fitted=False))
    assert plan.lower().count("sqrt(") == len(STANDIN_MODELS)
    assert not [line for line in plan.splitlines() if "ondition" in line.split(":")[0] and "renewal_rate" in line]
