"""What the vector searches share: usable vectors, their matrix form and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, columns: int | None = None) -> np.ndarray:
    """Vectors as the rows of a double matrix; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = np.zeros((len(lengths), max(columns or 0, lengths.max(initial=0))))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def widen(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(left.shape[1], right.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (left, right))


def contenders(rows: DataFrame, k: int) -> DataFrame:
    """The rows (``id``, ``vector``) that can be among the ``k`` best of any query.

    Equal vectors have equal scores, and ties go to the smaller id.  So of
    equal vectors only those with the ``k`` + 1 smallest ids count; one of
    these may be the query's own.
    """
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return rows.select("id", "vector").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank, ties to the smaller id."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
