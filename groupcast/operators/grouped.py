"""The caller's own function over groups of rows.

``apply_ordered`` gives it a group's rows one after the other, in order.
``map_groups`` gives it the group's rows in batches of bounded size, in any
order, so a group may be larger than a task's memory.  Both move each group to
one task, and both return any number of rows per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.session import ship_package


def apply_ordered(rows: DataFrame, function: Callable[[list[Row]], Iterator[tuple]], returns: str | T.StructType, by: list[str], order: list[str]) -> DataFrame:
    """Call ``function`` with each group's rows in ascending ``order``; it returns the group's result rows.

    Rows that are equal in ``by`` are a group, nulls among them.  Sort by
    enough columns if the result depends on the order of equal rows.  The rows
    of a group are held together, so a group must fit a task.
    """
    ship_package(rows.sparkSession)

    class Group:
        def __init__(self):
            self.rows: list[Row] = []

        def eval(self, row: Row):
            self.rows.append(row)

        def terminate(self):
            if self.rows:
                yield from function(self.rows)

    return F.udtf(Group, returnType=returns)(rows.asTable().partitionBy(*by).orderBy(*order))


def map_groups(
    rows: DataFrame, function: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], returns: str | T.StructType, by: list[str]
) -> DataFrame:
    """Call ``function`` with each group's key and its rows in batches; it yields any number of result frames."""
    ship_package(rows.sparkSession)

    def run(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(key, batches)

    return rows.groupBy(*by).applyInPandas(run, returns)
