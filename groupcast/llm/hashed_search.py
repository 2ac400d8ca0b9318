"""Approximate nearest neighbours by multi-probe p-stable hashing.

A hash projects a vector on random directions and cuts each projection into
cells of equal width; near vectors tend to share the cell of each.  Every row
is in several such tables.  A query looks not only into its own bucket but also
into the buckets around it, in the order in which they are likely to hold its
neighbours: stepping over a near cell border costs less than over a far one.
Everything found is ranked by its exact inner product.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupcast.llm.vectors import best, contenders, matrix, usable, widen
from groupcast.session import checkpoint_root, ship_package

#: Buckets that a query may visit in each table.
PROBES = (4, 8, 12, 16, 24, 32, 48, 64, 96, 128)
SAMPLE = 64


class Tables:
    """Random projections of all tables, and the order in which buckets around a query are visited."""

    def __init__(self, dimensions: int, tables: int, directions: int, width: float, probes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(tables, dimensions, directions))
        self.shifts = rng.uniform(0, 1, (tables, 1, directions))
        self.factors = rng.integers(1, 1 << 62, directions) | 1
        self.width, self.steps = width, visiting_order(directions)[:probes]

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.directions[table] / self.width + self.shifts[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Each vector's bucket."""
        return (np.floor(self.places(vectors, table)).astype(np.int64) * self.factors).sum(axis=1)

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The buckets that each vector visits as a query, its own first."""
        places = self.places(vectors, table)
        cells = np.floor(places)
        own = (cells.astype(np.int64) * self.factors).sum(axis=1)
        borders = np.concatenate([places - cells, 1 - places + cells], axis=1)
        moves = np.concatenate([-self.factors, self.factors])[np.argsort(borders, axis=1)]
        return np.stack([own + moves[:, list(step)].sum(axis=1) for step in self.steps], axis=1)


def visiting_order(directions: int) -> list[tuple[int, ...]]:
    """Sets of cell borders to step over, by the expected sum of their squared distances.

    Borders are numbered from the nearest to the farthest of the two that each
    direction has; nobody steps over both borders of one direction.
    """
    m = directions
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(m, 0, -1)]
    costs = near + far
    steps = [step for size in range(min(m, 5) + 1) for step in combinations(range(2 * m), size) if not any(2 * m - 1 - at in step for at in step)]
    return sorted(steps, key=lambda step: (sum(costs[at] for at in step), step))


def top_products(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and vectors, and the products, of each query's ``k`` largest, ties to the smaller id."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
        rough[rough < (least - 1e-9 * (1 + np.abs(least)))[:, None]] = -np.inf
    at, to = np.nonzero(rough > -np.inf)
    # The same sum for equal vectors wherever they stand, so that ties are ties.
    exact = np.concatenate([np.einsum("ij,ij->i", queries[at[low : low + 65536]], vectors[to[low : low + 65536]]) for low in range(0, max(len(at), 1), 65536)])
    order = np.lexsort((ids[to], -exact, at))
    at, to, exact = at[order], to[order], exact[order]
    first = np.searchsorted(at, np.arange(len(queries)))
    keep = np.arange(len(at)) - first[at] < k
    return at[keep], to[keep], exact[keep]


def fit_tables(rows: DataFrame, count: int, k: int, tables: int, recall: float) -> Tables:
    """Choose cells and probes so that a sample of queries finds ``recall`` of its true neighbours.

    The neighbours of ``SAMPLE`` rows are found by comparing them with all rows;
    the driver holds them only, whatever the table's size.
    """
    sample = rows.orderBy(F.xxhash64("id", F.lit(7)), "id").limit(SAMPLE).toArrow()
    queries, query_ids = matrix(sample["vector"]), sample["id"].to_numpy()

    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                vectors, own = widen(matrix(part.column("vector")), queries)
                at, to, exact = top_products(vectors, part.column("id").to_numpy(), own, query_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), part.column("id").take(pa.array(to)), pa.array(exact), part.column("vector").take(pa.array(to))], ["query_id", "vec_id", "score", "vector"])

    found = rows.select("id", "vector").mapInArrow(compare, "query_id long, vec_id long, score double, vector array<double>")
    near = best(found, k).join(found.select("query_id", "vec_id", "vector"), ["query_id", "vec_id"]).toArrow()
    vectors, queries = widen(matrix(near["vector"]), queries)
    by_id = np.argsort(query_ids)
    asked = queries[by_id[np.searchsorted(query_ids, near["query_id"].to_numpy(), sorter=by_id)]]
    width = 2 * float(np.sqrt((queries * queries).sum(axis=1).mean()))
    directions = int(np.clip(np.log2(count) / 2.6, 3, 16))
    for probes in PROBES:
        chosen = Tables(queries.shape[1], tables, directions, width, probes)
        hit = np.zeros(len(vectors), bool)
        for table in range(tables):
            hit |= (chosen.probes(asked, table) == chosen.buckets(vectors, table)[:, None]).any(axis=1)
        if not len(hit) or hit.mean() >= recall:
            break
    return chosen


def nearest(table: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", tables: int = 8, recall: float = 0.95, page: int = 8192) -> DataFrame:
    """About the ``k`` nearest other rows of each query by inner product: query_id, rank, vec_id, score.

    ``queries`` says which rows are queries.  ``recall`` is the share of true
    neighbours that a sample of queries must find before the search begins; the
    number of buckets visited follows from it.  Scores are exact, in double
    precision, and ties go to the smaller id.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id.  A shorter vector counts as ending in
    zeros.

    Buckets are gathered into pages of about ``page`` rows by a hash.  A bucket
    that has more rows or more visiting queries than a page is split by id on
    that side, and every part of one side meets every part of the other.  Of a
    vector that very many rows hold, only the rows that can win a tie are
    compared.
    """
    ship_package(table.sparkSession)
    checkpoint_root(table.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    rows = table.where(usable(F.col(vector_column)) & F.exists(vector_column, lambda x: x != 0) & F.col(id_column).isNotNull())
    rows = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
    count = rows.count()
    if not count:
        return best(rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")), k)
    hashes = fit_tables(rows, count, k, tables, recall)
    dimensions = hashes.directions.shape[1]

    def hashed(visits: bool, counting: bool = False):
        """Each vector once for every bucket that it is in or visits; only the buckets, if they are to be counted."""

        def run(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 2048):
                    part = batch.slice(start, 2048)
                    vectors = matrix(part.column("vector"), dimensions)[:, :dimensions]
                    for number in range(tables):
                        buckets = hashes.probes(vectors, number) if visits else hashes.buckets(vectors, number)[:, None]
                        numbers = pa.array(buckets.reshape(-1) * 31 + number)
                        if counting:
                            yield pa.RecordBatch.from_arrays([numbers], ["bucket"])
                            continue
                        yield pa.RecordBatch.from_arrays(
                            [part.column("id").take(at := pa.array(np.repeat(np.arange(len(vectors)), buckets.shape[1]))), part.column("vector").take(at), numbers],
                            ["id", "vector", "bucket"],
                        )

        return run

    schema = "id long, vector array<double>, bucket long"
    candidates, queried = contenders(rows, k), rows.where("query").select("id", "vector")
    indexed, asked = candidates.mapInArrow(hashed(False), schema), queried.mapInArrow(hashed(True), schema)
    pages = count * tables // page + 1

    def crowded(side: DataFrame, visits: bool, name: str) -> DataFrame:
        return side.mapInArrow(hashed(visits, counting=True), "bucket long").groupBy("bucket").count().where(F.col("count") > page).select("bucket", F.ceil(F.col("count") / page).alias(name))

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.coalesce(parts, F.lit(1)))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(parts, F.lit(1)) - 1))

    split = crowded(candidates, False, "parts").join(crowded(queried, True, "asked_parts"), "bucket", "full").checkpoint()
    indexed = indexed.join(split, "bucket", "left").withColumn("part", own("parts")).withColumn("asked_part", every("asked_parts"))
    asked = asked.join(split, "bucket", "left").withColumn("part", every("parts")).withColumn("asked_part", own("asked_parts"))
    group = F.pmod(F.xxhash64("bucket", "part", "asked_part"), F.lit(pages)).alias("page")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            vectors, own = widen(matrix(left["vector"]), matrix(right["vector"]))
            ids, query_ids = left["id"].to_numpy(), right["id"].to_numpy()
            buckets, visited = left["bucket"].to_numpy(), right["bucket"].to_numpy()
            order, visits = np.argsort(buckets, kind="stable"), np.argsort(visited, kind="stable")
            for bucket in np.intersect1d(buckets, visited):
                inside = order[np.searchsorted(buckets, bucket, "left", order) : np.searchsorted(buckets, bucket, "right", order)]
                asking = visits[np.searchsorted(visited, bucket, "left", visits) : np.searchsorted(visited, bucket, "right", visits)]
                for low in range(0, len(asking), 512):
                    few = asking[low : low + 512]
                    at, to, exact = top_products(vectors[inside], ids[inside], own[few], query_ids[few], k)
                    found.append((query_ids[few][at], ids[inside][to], exact))
        columns = [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    found = (
        indexed.select("id", "vector", "bucket", group)
        .groupBy("page")
        .cogroup(asked.select("id", "vector", "bucket", group).groupBy("page"))
        .applyInArrow(meet, "query_id long, vec_id long, score double")
    )
    return best(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
