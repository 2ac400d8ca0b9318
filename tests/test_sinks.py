"""Tag-partitioned sinks replace one tag only, are idempotent, and create tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from groupcast.plans import patients
from groupcast.plans.publishing import current_requests, publish_cases, publish_forecast, read_published, resume_runs
from groupcast.session import scratch_path
from groupcast.settings import RunSettings
from groupcast.sources.sinks import drop_partition, read_partitioned, replace_partition
from groupcast.sources.tables import SCHEMAS, read_table
from tests.builders import BASE_KEYS, feed_rows, month
from tests.conftest import data_dir

PRED = SCHEMAS["prediction_log"]


def _preds(spark, rows):
    return spark.createDataFrame(rows, PRED)


def test_replace_keeps_other_tags_and_is_idempotent(spark):
    table = scratch_path(spark, "t")
    replace_partition(_preds(spark, [("a", 1, 0, ""), ("a", 1, 0, "")]), table, "job_id", "a")
    replace_partition(_preds(spark, [("b", 2, 1, "")]), table, "job_id", "b")
    for _ in range(2):
        replace_partition(_preds(spark, [("a", 3, 1, "")]), table, "job_id", "a")
    rows = sorted(map(tuple, read_partitioned(spark, table, PRED).collect()))
    assert rows == [("a", 3, 1, ""), ("b", 2, 1, "")]


def test_drop_partition_and_missing_tag(spark):
    table = scratch_path(spark, "t")
    replace_partition(_preds(spark, [("cli", 1, 0, ""), ("cli", 1, 0, "")]), table, "job_id", "cli")
    replace_partition(_preds(spark, [("x y", 2, 1, "")]), table, "job_id", "x y")
    drop_partition(spark, table, "job_id", "nope")
    drop_partition(spark, table, "job_id", "cli")
    assert [tuple(r) for r in read_partitioned(spark, table, PRED).collect()] == [("x y", 2, 1, "")]


def test_a_failed_write_keeps_the_old_rows(spark):
    table = scratch_path(spark, "t")
    replace_partition(_preds(spark, [("a", 1, 0, "")]), table, "job_id", "a")
    broken = _preds(spark, [("a", 2, 0, "")]).withColumn("PatientId", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        replace_partition(broken, table, "job_id", "a")
    assert [tuple(r) for r in read_partitioned(spark, table, PRED).collect()] == [("a", 1, 0, "")]


def test_any_reader_sees_the_table_as_it_is(spark):
    """Replaced, purged and failed writes, read without this library; the tag has characters that folders may not have."""
    table = scratch_path(spark, "t")

    def plain():
        return sorted((row["job_id"], row["PatientId"]) for row in spark.read.parquet(table).collect())

    tag = "a/b: 50% [x]"
    replace_partition(_preds(spark, [("", 1, 0, ""), ("", 2, 0, "")]), table, "job_id", tag)
    replace_partition(_preds(spark, [("b", 5, 1, "")]), table, "job_id", "b")
    replace_partition(_preds(spark, [("", 3, 1, "")]), table, "job_id", tag)
    assert plain() == [(tag, 3), ("b", 5)]
    broken = _preds(spark, [("b", 6, 0, "")]).withColumn("PatientId", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        replace_partition(broken, table, "job_id", "b")
    assert plain() == [(tag, 3), ("b", 5)]
    drop_partition(spark, table, "job_id", tag)
    assert plain() == [("b", 5)]
    replace_partition(_preds(spark, []), table, "job_id", "b")
    assert plain() == []


def test_a_rejected_model_version_leaves_the_registry(spark):
    registry = scratch_path(spark, "registry")
    schema = patients.THRESHOLD_REGISTRY_SCHEMA
    good = spark.createDataFrame([("0", "v", 1, 0.5, "")], schema)
    for version in ("v", "cli"):
        patients.save_models(good, registry, version, schema)
        with pytest.raises(ValueError, match="more than one model"):
            patients.save_models(good.union(good), registry, version, schema)
    # The scratch version is deleted before it is trained again.
    assert [row["model_version"] for row in spark.read.parquet(registry).collect()] == ["v"]


def test_missing_table_reads_empty(spark):
    assert read_partitioned(spark, scratch_path(spark, "none"), PRED).count() == 0


def test_registry_keeps_other_versions(spark):
    folder = data_dir("sf0.001")
    registry = scratch_path(spark, "registry")
    patients.threshold_train(spark, folder, registry, version="v-old")
    patients.threshold_train(spark, folder, registry, version="v-new")
    patients.threshold_train(spark, folder, registry, version="v-new")
    versions = read_partitioned(spark, registry, patients.THRESHOLD_REGISTRY_SCHEMA).groupBy("model_version").count()
    assert {r[0]: r[1] for r in versions.collect()} == {"v-old": 2, "v-new": 2}


def test_scoring_job_replaces_its_own_rows(spark):
    folder = data_dir("sf0.001")
    table = scratch_path(spark, "predictions")
    read_table(spark, folder, "prediction_log").write.partitionBy("job_id").parquet(table)
    before = read_partitioned(spark, table, PRED).filter(F.col("job_id") != "threshold-job")
    for _ in range(2):
        patients.threshold_score(spark, folder, table)
    after = read_partitioned(spark, table, PRED)
    assert after.filter(F.col("job_id") == "threshold-job").count() == read_table(spark, folder, "patient_features").count()
    assert sorted(map(tuple, after.filter(F.col("job_id") != "threshold-job").collect())) == sorted(map(tuple, before.collect()))


def _published_copy(spark, folder):
    table = scratch_path(spark, "published")
    read_table(spark, folder, "budget_output").write.partitionBy("BudgetCase").parquet(table)
    return table


def test_publish_replaces_one_case_and_creates_on_first_use(spark):
    folder = data_dir("sf0.001")
    rows = read_table(spark, folder, "budget_output")
    fresh = scratch_path(spark, "fresh")
    publish_cases(rows.filter(F.col("BudgetCase") == 2024010), fresh, [2024010])
    assert read_published(spark, fresh).count() == rows.filter(F.col("BudgetCase") == 2024010).count()
    table = _published_copy(spark, folder)
    publish_cases(rows.filter(F.col("BudgetCase") == 2023100).withColumn("BudgetCase", F.lit(2024040)), table, [2024040])
    out = read_published(spark, table)
    assert out.filter(F.col("BudgetCase") == 2024040).count() == rows.filter(F.col("BudgetCase") == 2023100).count()
    assert out.filter(F.col("BudgetCase") == 2024010).count() == rows.filter(F.col("BudgetCase") == 2024010).count()
    publish_cases(rows.limit(0), table, [2024040])
    assert read_published(spark, table).filter(F.col("BudgetCase") == 2024040).count() == 0


def test_current_request_is_latest_then_highest_run(spark):
    runs = spark.createDataFrame(
        [
            (1, 7, dt.date(2024, 4, 1), 12, 3, dt.datetime(2024, 4, 1), "failed"),
            (2, 7, dt.date(2024, 4, 1), 12, 3, dt.datetime(2024, 4, 2), "pending"),
            (3, 8, dt.date(2024, 4, 1), 12, 3, dt.datetime(2024, 4, 2), "done"),
            (4, 8, dt.date(2024, 4, 1), 12, 3, dt.datetime(2024, 4, 2), "failed"),
        ],
        SCHEMAS["forecast_runs"],
    )
    got = {r["budget_case"]: r["run_id"] for r in current_requests(runs).collect()}
    assert got == {7: 2, 8: 4}


def test_resume_runs_only_unfinished_cases_and_is_idempotent(spark):
    folder = data_dir("sf0.001")
    table = _published_copy(spark, folder)
    run_log = scratch_path(spark, "run-log")
    records = read_table(spark, folder, "renewal_records")
    runs = read_table(spark, folder, "forecast_runs")
    ts = dt.datetime(2027, 1, 10, 12)
    first = resume_runs(records, runs, table, run_log, run_ts=ts)
    first_rows = sorted(map(tuple, first.collect()), key=str)
    cases = {r[0] for r in first.select("BudgetCase").distinct().collect()}
    assert {2023100, 2024010, 2024040, 2024041, 2024070} <= cases
    # Untouched cases keep their rows.
    original = read_table(spark, folder, "budget_output").filter(F.col("BudgetCase").isin(2023100, 2024010))
    kept = first.filter(F.col("BudgetCase").isin(2023100, 2024010))
    assert kept.count() == original.count()
    # The stale rows of the failed run are gone: every 2024040 row carries this run time.
    assert {r[0] for r in first.filter(F.col("BudgetCase") == 2024040).select("RunDate").distinct().collect()} == {ts}
    again = resume_runs(records, runs, table, run_log, run_ts=dt.datetime(2030, 1, 1))
    assert sorted(map(tuple, again.collect()), key=str) == first_rows


def test_kept_cases_may_have_series_numbers_beyond_an_int(spark):
    table = scratch_path(spark, "published")
    large = 3_000_000_000
    rows = read_table(spark, data_dir("sf0.001"), "budget_output").where("BudgetCase = 2024010").limit(2)
    rows.withColumn("uID", F.lit(large)).write.partitionBy("BudgetCase").parquet(table)
    records = feed_rows(spark, [{"month": month(2023, m), "exp": 10, "ren": 5} for m in range(1, 13)] + [{"month": month(2024, 4), "exp": 8}])
    published = publish_forecast(records, table, [RunSettings()])
    assert sorted(tuple(r) for r in published.select("BudgetCase", "uID").collect()) == [(2024010, large), (2024010, large), (2024040, 1)]


def test_resumed_runs_keep_done_cases_with_series_numbers_beyond_an_int(spark):
    table, run_log = scratch_path(spark, "published"), scratch_path(spark, "run-log")
    large, asked = 3_000_000_000, dt.datetime(2024, 4, 4)
    done = dict(BASE_KEYS, Renewal_Month=month(2024, 1), uID=large, isPrimaryProduct=1, isFreeRevenue=0)
    done |= dict(Renewal_rate=0.5, expiries=8, Renewal=4.0, BudgetCase=2024010, RunDate=asked)
    schema = SCHEMAS["budget_output"]
    spark.createDataFrame([tuple(done[name] for name in schema.names)], schema).write.partitionBy("BudgetCase").parquet(table)
    requests = [(1, 2024010, dt.date(2024, 1, 1), 12, 3, asked, "done"), (2, 2024040, dt.date(2024, 4, 1), 12, 3, asked, "pending")]
    runs = spark.createDataFrame(requests, SCHEMAS["forecast_runs"])
    records = feed_rows(spark, [{"month": month(2023, m), "exp": 10, "ren": 5} for m in range(1, 13)] + [{"month": month(2024, 4), "exp": 8}])
    published = resume_runs(records, runs, table, run_log)
    assert sorted(tuple(r) for r in published.select("BudgetCase", "uID").collect()) == [(2024010, large), (2024040, 1)]
