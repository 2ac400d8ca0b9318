"""Column expressions shared by the jobs.  All are built-in Spark functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def renewal_rate(renewed: Column, expired: Column) -> Column:
    """Renewed over expired units; 0 when nothing expired; NULL renewals stay NULL.

    Not capped: more renewals than expirations give a rate above 1.
    """
    return F.when(expired > 0, renewed.cast("double") / expired).otherwise(F.lit(0.0))


def valid_rate(rate: Column) -> Column:
    """Keep a rate inside [0, 1]; anything else (NULL and NaN included) becomes 0.

    A rate of 1.01 becomes 0, not 1: out-of-range forecasts are treated as
    unusable rather than clamped.
    """
    return F.when(rate.between(0.0, 1.0) & ~F.isnan(rate), rate).otherwise(F.lit(0.0))


def partition_of(patient_id: Column, partitions: int = 2) -> Column:
    """Data partition of a row as text: the id modulo ``partitions``.

    Spark's ``%`` keeps the dividend's sign, so a negative id gives '-1'.
    """
    return (patient_id % F.lit(partitions)).cast("string")


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
