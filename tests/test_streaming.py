"""Streaming and incremental monthly totals equal the batch roll-up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from groupcast.plans.renewal import MONTHLY_COLS, eligible_records, prepare_monthly
from groupcast.session import scratch_path
from groupcast.settings import KEY_COLS, MONTH, RunSettings
from groupcast.sources.sinks import path_exists
from groupcast.sources.tables import SCHEMAS, read_table
from groupcast.streaming import monthly
from groupcast.streaming.incremental import merge_lines, read_monthly
from groupcast.streaming.monthly import current_totals, feed_stream, monthly_totals_stream, start_totals_job
from tests.conftest import data_dir


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_stream_stopped_within_a_batch_equals_batch_after_restart(spark, monkeypatch):
    """Files land in two halves; the job fails after a batch's rows are written, and before the batch counts as done."""
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "renewal_records")
    landing, target, checkpoint = (scratch_path(spark, name) for name in ("landing", "totals", "ckpt"))

    def run():
        stream = feed_stream(spark, landing, SCHEMAS["renewal_records"])
        start_totals_job(monthly_totals_stream(stream, RunSettings()), target, checkpoint, compact_every=2).awaitTermination()

    def fail(*_):
        raise OSError("made up for the test")

    late = F.year("loaded_at") > 2021
    lines.filter(~late).repartition(3).write.parquet(landing)
    with monkeypatch.context() as patched:
        patched.setattr(monthly, "append_rows", fail)
        with pytest.raises(StreamingQueryException):
            run()
    assert path_exists(spark, f"{target}/batch_id=1") and not path_exists(spark, f"{target}/batch_id=2")
    run()
    lines.filter(late).repartition(2).write.mode("append").parquet(landing)
    run()
    assert path_exists(spark, f"{target}/{monthly.COMPACTED}/batch_id=3")
    got = current_totals(spark, target)
    cols = [*KEY_COLS, MONTH, "tot_expiration_units", "tot_renewal_units"]
    assert _sorted(got, cols) == _sorted(prepare_monthly(spark, folder), cols)
    assert got.agg(F.sum("lines")).first()[0] == eligible_records(spark, folder).count()


def test_incremental_merge_equals_full_rollup_and_is_idempotent(spark):
    folder = data_dir("odd")
    settings = RunSettings()
    lines = read_table(spark, folder, "renewal_records")
    table = scratch_path(spark, "store")
    merge_lines(lines, table, settings, upto=dt.datetime(2022, 1, 1))
    merge_lines(lines, table, settings, upto=dt.datetime(2024, 4, 3, 6))
    merged = merge_lines(lines, table, settings)
    want = _sorted(prepare_monthly(spark, folder), MONTHLY_COLS)
    assert _sorted(merged, MONTHLY_COLS) == want
    assert _sorted(merge_lines(lines, table, settings), MONTHLY_COLS) == want
    assert _sorted(read_monthly(spark, table), MONTHLY_COLS) == want
