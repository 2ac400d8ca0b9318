"""Whitening of embeddings: uncorrelated components of variance one, from eigenvectors refined to double precision.

Spark sums the different vectors and, once their mean is known, the products
of the centred ones.  The driver gets the covariance only, whose size is the
square of a vector's.  Its eigenvectors are found in single precision and then
corrected by matrix products in higher precision (Ogita and Aishima 2018).
Each correction about doubles the right digits of well separated eigenvalues.
Vectors of eigenvalues that lie too close together cannot be told apart that way:
they are turned among themselves by a problem of their own, shifted to the
cluster, before the next correction (Ogita and Aishima 2019).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.llm.vectors import matrix, usable
from groupcast.session import scratch_path, ship_package
from groupcast.sources.sinks import delete_path

#: Corrections at most; three or four are enough for separated eigenvalues.
CORRECTIONS = 12
#: Vectors that are multiplied together.
SLICE = 4096


def refine(covariance: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One correction of approximate eigenvectors (columns), with their eigenvalues.

    Vectors of eigenvalues that differ less than the error bound are only made orthogonal.
    """
    lack = np.eye(len(covariance), dtype=vectors.dtype) - vectors.T @ vectors
    product = vectors.T @ (covariance @ vectors)
    values = np.diag(product) / (1 - np.diag(lack))
    rest = product - np.diag(values)
    bound = 2 * (np.linalg.norm(rest.astype(float)) + np.abs(values).max() * np.linalg.norm(lack.astype(float)))
    bound = max(bound, len(values) * np.finfo(float).eps * np.abs(values).max())
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > bound
    change = np.where(apart, (product + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
    return vectors + vectors @ change, values


def clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Groups of two and more eigenvalues whose neighbours differ by ``width`` at most."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > width) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigenpairs(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(covariance).max(initial=0)
    if not scale:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    exact = covariance.astype(np.longdouble) / scale
    _, rough = np.linalg.eigh(exact.astype(np.float32))
    vectors = rough.astype(np.longdouble)
    size = len(covariance)
    for _ in range(CORRECTIONS):
        vectors, values = refine(exact, vectors)
        error = np.linalg.norm((exact @ vectors - vectors * values).astype(float))
        for group in clusters(values, 4 * error):
            own = vectors[:, group]
            middle = values[group].mean()
            # Shifted by the cluster's middle, its small differences keep their digits.
            inner = own.T @ (exact @ own - middle * own)
            _, turn = np.linalg.eigh(((inner + inner.T) / 2 / max(np.abs(inner).max(), np.finfo(float).tiny)).astype(float))
            vectors[:, group] = own @ turn
        if error <= size * np.finfo(float).eps / 16:
            break
    for _ in range(3):  # each step squares what is missing to orthogonal unit vectors
        vectors += vectors @ (np.eye(size) - vectors.T @ vectors) / 2
    values = (vectors * (exact @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def _summed(rows: DataFrame, column: str, measure, count: int) -> np.ndarray:
    """The sum of ``measure``, a square matrix for some vectors, over all vectors in ``column``.

    Every task sends its own sum, line by line; lines of the same number are added in Spark.
    """

    def own(batches):
        total = np.zeros((count, count))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                total += measure(batch.column(0).slice(start, SLICE))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), pa.array(list(total))], ["line", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"line": rows.column("line")[:1], "sums": pa.array([matrix(rows.column("sums"), count).sum(axis=0)])})

    lines = rows.select(column).mapInArrow(own, "line long, sums array<double>").groupBy("line").applyInArrow(add, "line long, sums array<double>")
    total = np.zeros((count, count))
    for line in lines.collect():
        total[line["line"]] = line["sums"]
    return total


def whiten(rows: DataFrame, vector: Column, components: int = 16) -> DataFrame:
    """Whiten integer vectors (arrays of longs) by the covariance of the different ones among them.

    Returns ``row`` (a struct of the input's columns, so that no name can
    clash), ``n`` (different vectors), ``deviation`` (the exact sum of squares of
    n times the vector minus the vectors' sum; null if it does not fit a long),
    ``whitened`` (the components with the largest eigenvalues, in falling order),
    ``explained`` (each one's share of the variance) and ``identity_error``: how
    far the covariance of the whitened different vectors is from the identity at most.

    Rows whose vector is null or has a null are left out.  Shorter vectors end
    in zeros.  There are as many components as a vector has entries at most.
    A component without variance is 0 for all rows, and takes no part in the error.
    """
    spark = rows.sparkSession
    ship_package(spark)
    own = rows.select(F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"), vector.alias("vector"))
    own = own.where(F.forall("vector", lambda x: x.isNotNull()))
    width = own.agg(F.max(F.size("vector"))).first()[0] or 0
    own = own.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))
    path = scratch_path(spark, "different-vectors")
    own.select("vector").distinct().write.parquet(path)
    different = spark.read.schema("vector array<long>").parquet(path)
    summed = different.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("at").collect()
    n = summed[0]["n"] if summed else 0
    sums = np.array([row["sum"] for row in summed], np.int64)
    whole, part = np.divmod(sums, max(n, 1))

    def entries(vectors) -> np.ndarray:
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))

    def centred(vectors) -> np.ndarray:
        """The vectors less their mean; whole numbers are subtracted first, so nothing is rounded away."""
        return (entries(vectors) - whole) - part / n

    def products(vectors) -> np.ndarray:
        found = centred(vectors)
        return found.T @ found

    covariance = _summed(different, "vector", products, len(sums)) / max(n, 1)
    values, vectors = eigenpairs(covariance)
    count = min(components, len(values))
    used = values[:count] > len(values) * np.finfo(float).eps * values.max(initial=0)
    turn = np.where(used, vectors[:, :count] / np.sqrt(np.where(used, values[:count], 1)), 0)
    explained = values[:count] / values.sum() if values.sum() > 0 else np.zeros(count)

    def squares(vectors) -> np.ndarray:
        found = centred(vectors) @ turn
        return found.T @ found

    apart = np.abs(_summed(different, "vector", squares, count) / max(n, 1) - np.diag(used.astype(float)))
    error = float(apart.max(initial=0))
    delete_path(spark, path)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                piece = batch.slice(start, SLICE)
                found = centred(piece.column("vector"))
                with np.errstate(over="ignore"):
                    exact = n * (entries(piece.column("vector")) - whole) - part
                    deviation = (exact * exact).sum(axis=1)
                fits = ((found * n) ** 2).sum(axis=1) < 2.0**63 - 2.0**20
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), pa.array(deviation, mask=~fits), pa.array(list(found @ turn), pa.list_(pa.float64()))], ["row", "deviation", "whitened"]
                )

    kinds = T.StructType([own.schema["row"], T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return own.mapInArrow(run, kinds).select(
        "row",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def steps_of(vector: Column, steps: int, shift: int) -> Column:
    """Each entry c as the whole number floor(``steps`` * c) + ``shift``; null unless the vector is usable."""
    return F.when(usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + shift))
