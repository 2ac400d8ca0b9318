"""The renewal panel: from feed lines to gap-free monthly rate series.

The panel is built for one or several budget cases at once.  The feed is
scanned and rolled up to one row per series key, holding the key's months, a
single time; every case is then derived from those rows, so forecasting many
cases costs one pass over the raw data.  Each case keeps its own cutoff,
horizon and validation settings, and every later frame carries ``BudgetCase``.

A series stays one row up to the published forecast: its history, its filled
rates and the expirations that its forecast applies to are all arrays of that
row, so no later stage joins on the ten keys.

``series``    one row per case and distinct key, numbered ``uID`` 1..N, with
              its ``months``; written to the checkpoint folder.
``bounds``    one row per case: first axis month, last history index.
``arrays``    the series with history and no NULL keys: gap-filled rates
              ordered by ``t``, and the months ahead that have expirations.

``monthly``, ``axis``, ``history`` and ``dense`` are long views of these.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.functions.columns import all_not_null, renewal_rate
from groupcast.operators.numbering import number_rows
from groupcast.session import checkpoint_root
from groupcast.settings import KEY_COLS, MONTH, RunSettings

CASE = "BudgetCase"


def line_filter() -> "F.Column":
    """Flags every usable line must carry, independent of the run's dates.

    A NULL in a tested column fails the test; text is compared exactly.
    """
    return (
        (F.col("Customer_Type") != F.lit("Not Evaluated"))
        & (F.col("IsPrimaryProduct") == 1)
        & (F.col("isFreeRevenue") == 0)
        & (F.col("free_trial_flag") == 0)
    )


def eligible_records(records: DataFrame, settings: RunSettings) -> DataFrame:
    """Feed lines a forecast with these settings may use, all columns unchanged."""
    end = F.add_months(F.lit(settings.cutoff), settings.horizon)
    return records.filter((F.col(MONTH) < end) & line_filter())


def params_frame(spark: SparkSession, settings: list[RunSettings]) -> DataFrame:
    """One row of parameters per budget case."""
    schema = T.StructType(
        [
            T.StructField(CASE, T.IntegerType(), False),
            T.StructField("cutoff", T.DateType(), False),
            T.StructField("horizon", T.IntegerType(), False),
            T.StructField("valid_months", T.IntegerType(), False),
            T.StructField("min_length", T.IntegerType(), False),
            T.StructField("lookback", T.IntegerType(), False),
            T.StructField("run_ts", T.TimestampNTZType(), False),
        ]
    )
    rows = [(s.budget_case, s.cutoff, s.horizon, s.valid_months, s.min_length, s.lookback, s.run_ts) for s in settings]
    return spark.createDataFrame(rows, schema)


@dataclass
class Panel:
    """Lazily built frames of the renewal panel for a list of budget cases."""

    records: DataFrame
    settings: list[RunSettings]

    def __post_init__(self):
        cases = [s.budget_case for s in self.settings]
        if len(set(cases)) != len(cases):
            raise ValueError("each budget case may appear once per panel")

    @property
    def spark(self) -> SparkSession:
        return self.records.sparkSession

    @property
    def series_partitions(self) -> int:
        conf = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(conf, self.spark.sparkContext.defaultParallelism)

    @cached_property
    def params(self) -> DataFrame:
        return params_frame(self.spark, self.settings)

    # -- one row per series -----------------------------------------------
    @cached_property
    def series(self) -> DataFrame:
        """Every distinct key per case, numbered in key order, with ``hist_cnt`` and its ``months``.

        The partition count is explicit because model fits follow, which must
        not be coalesced into a few tasks just because the rows are small.
        """
        return number_rows(self._rolled, KEY_COLS, [CASE], name="uID", partitions=self.series_partitions)

    @cached_property
    def _rolled(self) -> DataFrame:
        """``series_plan`` in the checkpoint folder: every later stage reads it, so the feed is scanned a single time."""
        checkpoint_root(self.spark)
        return self.series_plan.checkpoint()

    @cached_property
    def series_plan(self) -> DataFrame:
        """``series`` before the numbering (lazy).

        One scan of the feed and a map-side partial sum per (key, month).  A
        key's months are bounded by the calendar span, never by the number of
        feed lines.  Each key is copied to every case whose window holds one of
        its months.
        """
        latest_end = max(add_calendar_months(s.cutoff, s.horizon) for s in self.settings)
        lines = self.records.filter((F.col(MONTH) < F.lit(latest_end)) & line_filter())
        totals = lines.groupBy(*KEY_COLS, MONTH).agg(
            F.sum("expiration_units").alias("tot_expiration_units"),
            F.sum("renewal_units").alias("tot_renewal_units"),
            F.count(F.lit(1)).alias("lines"),
        )
        month = F.struct(MONTH, "tot_expiration_units", "tot_renewal_units", "lines")
        per_key = totals.groupBy(*KEY_COLS).agg(F.sort_array(F.collect_list(month)).alias("_all"))
        cases = F.array(
            *[
                F.struct(
                    F.lit(s.budget_case).alias("case"),
                    F.lit(s.cutoff).alias("cutoff"),
                    F.lit(add_calendar_months(s.cutoff, s.horizon)).alias("end"),
                )
                for s in self.settings
            ]
        )

        def as_seen(m):
            """A month as the case sees it: renewals hidden from the cutoff on."""
            hist = m[MONTH] < F.col("_case.cutoff")
            return F.struct(
                m[MONTH].alias(MONTH),
                m["tot_expiration_units"].alias("tot_expiration_units"),
                F.when(hist, m["tot_renewal_units"]).alias("tot_renewal_units"),
                hist.cast("int").alias("historial_period"),
                m["lines"].alias("lines"),
            )

        per_case = per_key.withColumn("_case", F.explode(cases)).select(
            F.col("_case.case").alias(CASE),
            *KEY_COLS,
            F.transform(F.filter("_all", lambda m: m[MONTH] < F.col("_case.end")), as_seen).alias("months"),
        )
        hist_cnt = F.nullif(F.size(_history("months")), F.lit(0)).cast("bigint")
        return per_case.filter(F.size("months") > 0).withColumn("hist_cnt", hist_cnt)

    @cached_property
    def _spans(self) -> DataFrame:
        """Per case: earliest month, first and last history month."""
        months = _history("months").getField(MONTH)
        return self._rolled.groupBy(CASE).agg(
            F.min(F.array_min(F.col("months").getField(MONTH))).alias("st_date"),
            F.min(F.array_min(months)).alias("_first"),
            F.max(F.array_max(months)).alias("_last"),
        )

    @cached_property
    def monthly(self) -> DataFrame:
        """Monthly totals per case, key and month, with the case's earliest month ``st_date``."""
        rows = self._rolled.select(CASE, *KEY_COLS, "hist_cnt", F.inline("months"))
        # One row per case, broadcast.
        return rows.join(F.broadcast(self._spans.select(CASE, "st_date")), CASE).select(
            CASE,
            *KEY_COLS,
            MONTH,
            "tot_expiration_units",
            "tot_renewal_units",
            "hist_cnt",
            "st_date",
            "historial_period",
            "lines",
        )

    # -- month axis -------------------------------------------------------
    @cached_property
    def bounds(self) -> DataFrame:
        """Per case: first axis month, last history index and case parameters."""
        start = F.when(F.dayofmonth("_first") == 1, F.col("_first")).otherwise(
            F.add_months(F.trunc("_first", "month"), 1)
        )
        last = F.trunc("_last", "month")
        bounds = self._spans.select(
            CASE,
            start.alias("axis_start"),
            (F.months_between(last, start) + 1).cast("int").alias("act_max_t"),
        ).filter(F.col("act_max_t") >= 1)
        return bounds.join(F.broadcast(self.params), CASE)

    @cached_property
    def axis(self) -> DataFrame:
        """Month index from the first history month through the horizon's end."""
        months = F.sequence(F.lit(0), F.col("act_max_t") + F.col("horizon") - 1)
        return self.bounds.select(CASE, "axis_start", "act_max_t", F.explode(months).alias("_k")).select(
            CASE,
            F.add_months("axis_start", F.col("_k")).alias(MONTH),
            (F.col("_k") + 1).cast("int").alias("t"),
            "act_max_t",
        )

    # -- history and dense series ------------------------------------------
    @cached_property
    def placed(self) -> DataFrame:
        """Every series with its history and its known expirations on the axis, which holds first days of months only."""
        return self._place(self.series)

    def _place(self, series: DataFrame) -> DataFrame:
        """``placed`` for some of the series."""

        def number(date):
            return F.year(date) * 12 + F.month(date)

        def index(m):
            return number(m[MONTH]) - number("axis_start") + 1

        def with_rate(m):
            return F.struct(
                m[MONTH].alias(MONTH),
                index(m).alias("t"),
                m["tot_expiration_units"].alias("tot_expiration_units"),
                m["tot_renewal_units"].alias("tot_renewal_units"),
                renewal_rate(m["tot_renewal_units"], m["tot_expiration_units"]).alias("renewal_rate"),
            )

        def step(m):
            return index(m) - F.col("act_max_t") - 1

        def ahead(m):
            return F.struct(m[MONTH].alias(MONTH), step(m).alias("step"), m["tot_expiration_units"].alias("expiries"))

        on_axis = F.filter("months", _on_axis)
        rows = series.join(F.broadcast(self.bounds), CASE)
        return (
            rows.withColumn("observed", F.transform(_history(on_axis), with_rate))
            .withColumn("upcoming", F.transform(F.filter(on_axis, lambda m: step(m).between(0, F.col("horizon") - 1)), ahead))
            .drop("months")
        )

    @cached_property
    def _observed(self) -> DataFrame:
        """Series without NULL keys that have history on the axis.

        They are chosen by their ``months``: a filter on ``observed`` would compute that column twice.
        """
        has_history = F.exists("months", lambda m: _on_axis(m) & (m["historial_period"] == 1))
        return self._place(self.series.filter(all_not_null(KEY_COLS) & has_history))

    @cached_property
    def history(self) -> DataFrame:
        """Observed history months on the axis, for keys without NULLs."""
        return self._observed.select(CASE, *KEY_COLS, "uID", "hist_cnt", F.inline("observed")).select(
            CASE, *KEY_COLS, MONTH, "uID", "t", "tot_expiration_units", "tot_renewal_units", "renewal_rate", "hist_cnt"
        )

    @cached_property
    def arrays(self) -> DataFrame:
        """One row per case and series: gap-filled rates ``ys`` from the first observed
        month through the last history month; a missing month or NULL rate is 0.

        ``upcoming`` holds the horizon months with expirations: month, 0-based
        forecast ``step`` and ``expiries``.
        """

        def with_gap(m, i):
            """A month's rate, followed by a zero for each month missing after it."""
            following = F.coalesce(F.get("observed", i + 1)["t"], F.col("act_max_t") + 1)
            return F.concat(F.array(F.coalesce(m["renewal_rate"], F.lit(0.0))), F.array_repeat(F.lit(0.0), following - m["t"] - 1))

        def months_where(test):
            return F.size(F.filter("observed", test))

        first_t = F.col("observed")[0]["t"]
        return self._observed.select(
            CASE,
            "uID",
            *KEY_COLS,
            "hist_cnt",
            first_t.alias("first_t"),
            F.flatten(F.transform("observed", with_gap)).alias("ys"),
            (F.col("act_max_t") - first_t + 1).cast("bigint").alias("n"),
            F.size("observed").alias("observed_months"),
            F.col("observed")[0][MONTH].alias("first_month"),
            F.array_max(F.col("observed").getField(MONTH)).alias("last_month"),
            months_where(lambda m: m["tot_expiration_units"] <= 0).alias("zero_expiry_months"),
            months_where(lambda m: m["renewal_rate"] > 1).alias("rate_above_1_months"),
            "upcoming",
            *["axis_start", "act_max_t", "horizon", "valid_months", "min_length", "lookback", "run_ts"],
        )

    @cached_property
    def dense(self) -> DataFrame:
        """Long view of ``arrays``: one row per case, series and filled month."""
        a = self.arrays.select(
            CASE, "uID", "first_t", "axis_start", "hist_cnt", "n", "min_length", F.posexplode("ys").alias("_i", "renewal_rate")
        )
        t = F.col("first_t") + F.col("_i")
        return a.select(
            CASE,
            "uID",
            t.cast("int").alias("t"),
            F.date_format(F.add_months("axis_start", t - 1), "yyyy-MM-dd").alias("ds"),
            "renewal_rate",
            "hist_cnt",
            F.col("n").alias("hist_cnt_v2"),
            (F.col("n") >= F.col("min_length")).alias("gated"),
        )

    @cached_property
    def modelled(self) -> DataFrame:
        """Series arrays long enough for the forecasters (filled length gate)."""
        return self.arrays.filter(F.col("n") >= F.col("min_length"))


def _history(months: "str | F.Column") -> "F.Column":
    """Those of a series' months that lie before the cutoff."""
    return F.filter(months, lambda m: m["historial_period"] == 1)


def _on_axis(m: "F.Column") -> "F.Column":
    """Whether a month of a series is given by its first day, as the axis has them."""
    return F.dayofmonth(m[MONTH]) == 1


def add_calendar_months(date: dt.date, months: int) -> dt.date:
    """``date`` moved by whole months, to the month's last day if it is shorter, like SQL's ``add_months``."""
    year, month = divmod(date.year * 12 + date.month - 1 + months, 12)
    return dt.date(year, month + 1, min(date.day, calendar.monthrange(year, month + 1)[1]))
