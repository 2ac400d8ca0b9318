"""Exact search for the largest inner products of integer vectors, by a pivot table.

The distances from a few pivot vectors to everything are computed once.  By the
triangle inequality, two vectors are at least as far apart as their distances
to any pivot differ; the largest difference bounds the inner product from
above.  Candidates are evaluated in the order of that bound, until the next
bound is below the k-th best product found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupcast.llm.vectors import best, contenders, matrix, usable, widen
from groupcast.session import ship_package

#: Components beyond this count as this much, so that squares stay finite.
LARGEST = 1e150
#: The largest score; its negative is the smallest.
TOP = (1 << 63) - 1
#: Queries whose bounds are held in memory at a time.
TOGETHER = 128


def products(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors held as doubles; those beyond 64 bits count as ``TOP`` or minus ``TOP``."""
    size = np.abs(candidates).max(axis=1, initial=0) * np.abs(query).sum()
    if size.max(initial=0) < 1 << 53:
        return (candidates @ query).astype(np.int64)
    found = np.empty(len(candidates), np.int64)
    small = size < 1 << 62
    if small.any():
        found[small] = candidates[small].astype(np.int64) @ query.astype(np.int64)
    whole = [int(x) for x in query]
    for at in np.flatnonzero(~small):
        found[at] = min(max(sum(int(x) * y for x, y in zip(candidates[at], whole)), -TOP), TOP)
    return found


def search(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, pivot_ids: np.ndarray, k: int, step: int = 256
) -> list[tuple[int, int, int]]:
    """(query id, vector id, product) of each query's ``k`` largest products, ties to the smaller id.

    Pivots are candidates too, here or in another block, so products below the
    k-th best of theirs are left out.
    """
    norms, query_norms, pivot_norms = ((m * m).sum(axis=1) for m in (vectors, queries, pivots))
    # The distance to a pivot that is very much longer would be rounded too far.
    near = pivot_norms < 1e12 * max(1, min(norms.min(), query_norms.min()))
    table = np.sqrt(np.maximum(norms + pivot_norms[near, None] - 2 * (pivots[near] @ vectors.T), 0))
    own = np.sqrt(np.maximum(query_norms + pivot_norms[near, None] - 2 * (pivots[near] @ queries.T), 0))
    found = []
    for low in range(0, len(queries), TOGETHER):
        part = slice(low, low + TOGETHER)
        apart = np.zeros((len(queries[part]), len(vectors)))
        for distances, distances_of_queries in zip(table, own[:, part]):
            np.maximum(apart, np.abs(distances_of_queries[:, None] - distances), out=apart)
        total = query_norms[part, None] + norms
        bounds = (total - apart * apart) / 2 + 1e-6 * total + 1  # more than rounding can take away
        bounds[~(total < 1e300)] = np.inf
        for query, query_id, bound in zip(queries[part], query_ids[part], bounds):
            order = np.argsort(-bound)
            order = order[ids[order] != query_id]
            top_ids, top = ids[:0], np.zeros(0, np.int64)
            known = np.sort(products(pivots[pivot_ids != query_id], query))
            floor = known[-k] if len(known) >= k else -TOP
            for start in range(0, len(order), step):
                if bound[order[start]] < (max(floor, top[-1]) if len(top) == k else floor):
                    break
                more = order[start : start + step]
                top_ids, top = np.concatenate([top_ids, ids[more]]), np.concatenate([top, products(vectors[more], query)])
                chosen = np.lexsort((top_ids, -top))[:k]
                top_ids, top = top_ids[chosen], top[chosen]
            found += zip([query_id] * len(top), top_ids, top)
    return found


def largest_products(table: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding", pivots: int = 32, block: int = 4096) -> DataFrame:
    """Each query's ``k`` largest inner products over all other rows: query_id, rank, vec_id, score.

    Components are first turned into ``floor(scale * x)``.  ``queries`` says
    which rows are queries.  Ties go to the smaller id.  A query with fewer
    than ``k`` candidates gets all of them.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  A product that does not fit a long counts as the
    largest one or its negative.  A shorter vector counts as ending in zeros.  Of a repeated id every row is a
    candidate, but none of its own.

    Candidates and queries are both dealt into blocks of about ``block`` rows
    by a hash, and every pair of blocks is one group, so a group's size does
    not depend on the data's.  Of a vector that very many rows hold, only the
    rows that can win a tie are compared.
    """
    ship_package(table.sparkSession)
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.when(F.abs(x) * scale < 1 << 53, F.floor(x * scale).cast("double")).otherwise(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x * scale))))
    rows = table.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), scaled.alias("vector"), F.coalesce(queries, F.lit(False)).alias("query")
    )
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("query").cast("int")).alias("queries")).first()
    blocks, query_blocks = size["rows"] // block + 1, (size["queries"] or 0) // block + 1
    chosen = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    pivot_matrix = matrix(pa.array([row["vector"] for row in chosen], pa.list_(pa.float64()))) if chosen else np.zeros((0, 0))
    pivot_ids = np.array([row["id"] for row in chosen], np.int64)

    def dealt(into: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(into))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    candidates = contenders(rows, k).select("id", "vector", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.where("query").select("id", "vector", every(blocks).alias("block"), dealt(query_blocks).alias("query_block"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            vectors, own = widen(matrix(left["vector"]), matrix(right["vector"]))
            vectors, table_pivots = widen(vectors, pivot_matrix)
            vectors, own = widen(vectors, own)
            found = search(vectors, left["id"].to_numpy(), own, right["id"].to_numpy(), table_pivots, pivot_ids, k)
        return pa.table({name: pa.array([row[at] for row in found], pa.int64()) for at, name in enumerate(("query_id", "vec_id", "score"))})

    keys = ["block", "query_block"]
    found = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")
    return best(found, k)
