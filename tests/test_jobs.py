"""Laws of the feed checks and the micro-model jobs on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from groupcast.operators import micromodels as mm
from groupcast.operators.boosting import BoostParams
from groupcast.operators.panel import Panel, add_calendar_months, eligible_records
from groupcast.plans import patients
from groupcast.session import scratch_path
from groupcast.settings import KEY_COLS, RunSettings
from groupcast.sources.tables import SCHEMAS, SchemaMismatch, check_schema, read_table
from tests.builders import month
from tests.conftest import data_dir


def test_schema_check_fails_on_missing_column_or_type(spark):
    df = spark.createDataFrame([(1, "x")], "PatientId bigint, HasDiabetes string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, SCHEMAS["patient_diagnoses"], "patient_diagnoses")
    with pytest.raises(SchemaMismatch):
        check_schema(df.select("PatientId"), SCHEMAS["patient_diagnoses"], "patient_diagnoses")


def test_feed_lines_of_a_cutoff_at_the_end_of_a_month(spark):
    settings = RunSettings(cutoff="2024-03-31", horizon=11)
    assert add_calendar_months(settings.cutoff, 11) == dt.date(2025, 2, 28)
    lines = read_table(spark, data_dir("odd"), "renewal_records")
    assert Panel(lines, [settings]).monthly.agg(F.sum("lines")).first()[0] == eligible_records(lines, settings).count()


def test_bound_limits_only_the_fitted_rows_and_packs_score_alike(spark):
    rows = patients.train_rows(spark, data_dir("sf0.001"), partitions=4)
    params = BoostParams(rounds=3, max_depth=2)
    models = mm.train_models(rows, "v", params).cache()
    bounded = mm.train_models(rows, "v", params, fit_rows=40)
    assert {(r[0], r[1]) for r in models.select("partition_id", "num_rows").collect()} == {(r[0], r[1]) for r in bounded.select("partition_id", "num_rows").collect()}
    one, several = mm.score_rows(rows, models), mm.score_rows(rows, models, pack_bytes=1)
    assert len(mm.model_packs(models, 1)) == 4
    assert sorted(map(str, one.collect())) == sorted(map(str, several.collect()))


def test_each_row_gets_its_own_partition_model(spark):
    # Four made-up patients; partition 0's model always says 0, partition 1's always 1.
    rows = spark.createDataFrame(
        [(i, str(i % 2), *[float(i)] * 8, i % 2) for i in range(4)] * 10,
        "PatientId bigint, partition_id string, " + ", ".join(f"{f} double" for f in mm.MODEL_FEATURES) + ", HasDiabetes int",
    )
    models = mm.train_models(rows, "t", BoostParams(rounds=3))
    scored = mm.score_rows(rows.dropDuplicates(["PatientId"]), models).orderBy("PatientId")
    assert [r["prediction"] for r in scored.collect()] == [0, 1, 0, 1]
    missing = rows.limit(1).withColumn("partition_id", F.lit("9"))
    assert mm.score_rows(missing, models).first()["prediction"] is None


def test_micro_models_beat_majority_and_score_every_row(spark):
    folder = data_dir("sf0.01")
    registry = scratch_path(spark, "registry")
    models = patients.train_micro_models(spark, folder, registry)
    assert models.count() == 2
    metrics = patients.evaluate_models(spark, patients.holdout_rows(spark, folder), models, scratch_path(spark, "eval"))
    balance = {r["partition_id"]: r["positive_share"] for r in patients.class_balance(spark, folder).filter("split = 'holdout'").collect()}
    for m in metrics.collect():
        majority_error = min(balance[m["partition_id"]], 1 - balance[m["partition_id"]])
        assert m["mae"] < majority_error
    scored = patients.score_features(spark, folder, models, "job")
    assert scored.count() == read_table(spark, folder, "patient_features").count()
    shared = patients.score_shared_model(spark, folder, params=BoostParams(rounds=10))
    assert shared.filter(F.col("HasDiabetes").isNull()).count() == 0


def test_jobs_on_a_sql_defined_dataset(spark):
    from groupcast.sources.tables import scan_query

    folder = data_dir("sf0.001")
    views = {"f": read_table(spark, folder, "patient_features"), "d": read_table(spark, folder, "patient_diagnoses")}
    train = scan_query(spark, "SELECT f.*, d.HasDiabetes FROM f JOIN d USING (PatientId) WHERE PatientId % :k <> 0", views, {"k": 5})
    registry = scratch_path(spark, "registry")
    models = patients.train_job(train, registry, "sql-v1", BoostParams(rounds=5))
    assert models.count() == 2
    holdout = scan_query(spark, "SELECT f.*, d.HasDiabetes FROM f JOIN d USING (PatientId) WHERE PatientId % 5 = 0", views)
    metrics = patients.evaluate_job(holdout, registry, "sql-v1", scratch_path(spark, "report"))
    assert metrics.count() == 2
    scored = patients.score_job(views["f"], registry, "sql-v1", "sql-job", scratch_path(spark, "preds"))
    assert scored.count() == views["f"].count()


def test_partition_count_is_a_parameter(spark):
    folder = data_dir("sf0.001")
    models = patients.train_micro_models(spark, folder, scratch_path(spark, "registry"), "p3", BoostParams(rounds=3), partitions=3)
    assert sorted(r["partition_id"] for r in models.collect()) == ["0", "1", "2"]
