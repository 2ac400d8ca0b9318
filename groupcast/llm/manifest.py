"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

Rows are the leaves of trees (one tree per value of a column, say a language),
and the trees' roots are the leaves of a last tree, whose root stands for the
dataset.  Every eight neighbours have one parent: the SHA-256, in lowercase hex,
of their digests in a row.  The last parent of a level may have fewer children.

The nodes are kept in a log, as if each had been appended when it was complete:
a parent directly after its last child (postorder).  Then a node's position
follows from its level, its place and the number of leaves alone, so a proof's
siblings are looked up by computed positions.  Aligned builders write the log
side by side: each takes 8**``SPAN`` leaves, whose nodes lie together in it, and
the builders of the next round take what these end with.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.operators.numbering import number_rows
from groupcast.session import scratch_path, ship_package

FANOUT = 8
#: Levels that one builder adds.
SPAN = 4
#: Characters of a digest.
WIDTH = 64

#: A row of the log: nodes of a tree that follow each other from position ``first``; ``block`` is their builder's number.
LOG = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("first", pa.int64()), ("nodes", pa.string())])
LOG_COLUMNS = "tree string, block long, first long, nodes string"
#: The way from a leaf to the root: for each node on it, the siblings before and after it.
STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def height(leaves: int) -> int:
    """Levels above the leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def position(level: int, place: int, leaves: int) -> int:
    """Where in the log the node stands that is at ``place`` of ``level`` (both from 0) in a tree of so many leaves."""
    top = height(leaves)
    done = (place + 1) * FANOUT**level
    if done >= leaves:  # the nodes over the last leaf end the log, the root last
        size = sum(-(-leaves // FANOUT**above) for above in range(top + 1))
        return size - 1 - (top - level)
    # Nodes complete after ``done`` leaves, without those above this one that end at the same leaf.
    found = sum(done // FANOUT**above for above in range(top + 1))
    return found - 1 - sum(done % FANOUT**above == 0 for above in range(level + 1, top + 1))


def digest_of(values: list[Column]) -> Column:
    """A row's leaf: the digest of its values, each as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(steps: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _last(nodes: Column) -> Column:
    return F.right(nodes, F.lit(WIDTH))


def _builder(level: int, span: int):
    """A function that makes the log's rows of ``span`` levels above its group's nodes, which are of ``level``."""

    def build(key, rows):
        tree, block, size = (value.as_py() for value in key)
        order = np.argsort(rows.column("place").to_numpy())
        digests = rows.column("digest").take(pa.array(order)).to_pylist()
        start = block * FANOUT**span
        made = [(position(0, start + at, size), digest) for at, digest in enumerate(digests)] if not level else []
        for above in range(level + 1, min(level + span, height(size)) + 1):
            digests = [sha256("".join(digests[at : at + FANOUT]).encode()).hexdigest() for at in range(0, len(digests), FANOUT)]
            start //= FANOUT
            made += [(position(above, start + at, size), digest) for at, digest in enumerate(digests)]
        made.sort()
        if not level:  # no other node stands between these
            made = [(made[0][0], "".join(digest for _, digest in made))]
        firsts, texts = zip(*made)
        return pa.table([[tree] * len(made), [block] * len(made), firsts, texts], schema=LOG)

    return build


def write_log(leaves: DataFrame, log: str, span: int = SPAN) -> DataFrame:
    """Write all nodes of the leaves' trees to the folder ``log``; return each ``tree`` with its ``leaves`` and ``root``.

    ``leaves`` has ``tree`` (text, not null), ``place`` (from 0, without gaps in
    a tree) and ``digest``.  There is one round of builders per ``span`` levels.
    """
    spark = leaves.sparkSession
    ship_package(spark)
    sizes = stored(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves")), "tree-sizes")
    most = sizes.agg(F.max("leaves")).first()[0] or 0
    nodes, level, rounds = leaves, 0, []
    while level == 0 or most > FANOUT**level:
        # Trees with a single node left are complete.
        going = nodes.join(sizes.where(F.col("leaves") > (FANOUT**level if level else 0)), "tree")
        blocks = going.select("tree", F.floor(F.col("place") / FANOUT**span).alias("block"), "leaves", "place", "digest").groupBy("tree", "block", "leaves")
        folder = f"{log}/round={len(rounds)}"
        blocks.applyInArrow(_builder(level, span), LOG_COLUMNS).write.parquet(folder)
        rounds.append(spark.read.schema(LOG_COLUMNS).parquet(folder))
        nodes = rounds[-1].groupBy("tree", F.col("block").alias("place")).agg(F.max_by(_last(F.col("nodes")), "first").alias("digest"))
        level += span
    roots = read_log(spark, log).groupBy("tree").agg(F.max_by(_last(F.col("nodes")), "first").alias("root"))
    return stored(roots.join(sizes, "tree"), "tree-roots")


def read_log(spark, log: str) -> DataFrame:
    """The log's rows; those of the first round of builders have ``round`` 0."""
    return spark.read.schema(LOG_COLUMNS + ", round int").parquet(log)


def proofs(rows: DataFrame, log: str, trees: DataFrame, span: int = SPAN) -> DataFrame:
    """Add to each row its proof ``steps``, from siblings looked up in the log by position.

    ``rows`` has ``tree`` and ``place`` as they were written, ``trees`` is what
    ``write_log`` returned, with the steps from each tree's root onwards in
    ``onwards``.
    """
    written = read_log(rows.sparkSession, log)

    @F.udf("array<long>")
    def wanted(block, leaves):
        """Positions of the siblings above a builder's nodes."""
        found = []
        for level in range(span, height(leaves)):
            first = block // FANOUT ** (level - span + 1) * FANOUT
            found += [position(level, place, leaves) for place in range(first, min(first + FANOUT, -(-leaves // FANOUT**level)))]
        return found

    blocks = written.where("round = 0").join(trees.select("tree", "leaves", "onwards"), "tree")
    # A node above the first builders' ends a row of the log.
    ends = written.select("tree", (F.col("first") + F.length("nodes") / WIDTH - 1).cast("long").alias("position"), _last(F.col("nodes")).alias("digest"))
    asked = blocks.where(F.col("leaves") > FANOUT**span).select("tree", "block", F.explode(wanted("block", "leaves")).alias("position"))
    above = asked.join(ends, ["tree", "position"]).groupBy("tree", "block").agg(F.collect_list(F.struct("position", "digest")).alias("above"))
    blocks = blocks.join(above, ["tree", "block"], "left").select("tree", "block", "leaves", "first", "nodes", "above", "onwards")

    def extract(key, own, block):
        size, first, nodes = (block.column(name)[0].as_py() for name in ("leaves", "first", "nodes"))
        others = {node["position"]: node["digest"] for node in block.column("above")[0].as_py() or []}
        places = own.column("place").to_numpy()
        steps: list[tuple[str, str]] = []
        taken = []

        def digest(level, place):
            at = position(level, place, size)
            return others[at] if level >= span else nodes[(at - first) * WIDTH : (at - first + 1) * WIDTH]

        for level in range(height(size)):
            listed, inverse = np.unique(places // FANOUT**level, return_inverse=True)
            taken.append(inverse + len(steps))
            run, digests = None, []
            for place in listed.tolist():
                if place // FANOUT != run:
                    run = place // FANOUT
                    digests = [digest(level, at) for at in range(run * FANOUT, min(run * FANOUT + FANOUT, -(-size // FANOUT**level)))]
                at = place % FANOUT
                steps.append(("".join(digests[:at]), "".join(digests[at + 1 :])))
        for step in block.column("onwards")[0].as_py():
            taken.append(np.full(len(places), len(steps)))
            steps.append((step["before"], step["after"]))
        kinds = pa.struct([("before", pa.string()), ("after", pa.string())])
        found = pa.array([dict(zip(("before", "after"), step)) for step in steps], kinds)
        chosen = np.stack(taken, axis=1).reshape(-1) if taken else np.empty(0, np.int64)
        offsets = np.arange(len(places) + 1, dtype=np.int32) * len(taken)
        return own.drop_columns(["block"]).append_column("steps", pa.ListArray.from_arrays(pa.array(offsets), found.take(pa.array(chosen))))

    placed = rows.withColumn("block", F.floor(F.col("place") / FANOUT**span))
    schema = T.StructType([*rows.schema.fields, T.StructField("steps", STEPS)])
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(extract, schema)


def certify(rows: DataFrame, digest: Column, tree: Column, order: list[str], log: str, span: int = SPAN) -> DataFrame:
    """Build the manifest of all rows in the folder ``log`` and give each row its proof.

    Returns ``row`` (a struct of the input's columns, so that no name can
    clash), its ``digest``, the ``tree_root`` and the ``root`` of all, and
    ``steps`` from the leaf to the latter.  In a tree, rows are in ascending
    ``order``, nulls first; those that are equal in it are ordered by digest.
    Trees are ordered by the UTF-8 bytes of ``tree``, null first.  An empty
    table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    keys = [f"order_{at}" for at in range(len(order))]
    leaves = rows.select(
        F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"), digest.alias("digest"), named.alias("tree"), *(F.col(f"`{name}`").alias(key) for name, key in zip(order, keys))
    )
    leaves = number_rows(leaves, [*keys, "digest"], ["tree"], name="place", kind="long").withColumn("place", F.col("place") - 1).drop(*keys)
    trees = write_log(leaves, f"{log}/trees", span)
    tops = number_rows(trees.select("tree", F.col("root").alias("digest")), ["tree"], name="number", kind="long")
    tops = tops.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), "digest", F.col("tree").alias("own"))
    top = write_log(tops, f"{log}/top", span).withColumn("onwards", F.array().cast(STEPS))
    onwards = proofs(tops, f"{log}/top", top, span).select(F.col("own").alias("tree"), F.col("steps").alias("onwards"))
    trees = stored(trees.join(onwards, "tree"), "tree-proofs")
    root = top.first()
    proven = proofs(leaves, f"{log}/trees", trees, span).join(trees.select("tree", F.col("root").alias("tree_root")), "tree")
    return proven.select("row", "digest", "tree_root", F.lit(root and root["root"]).alias("root"), "steps")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared scratch folder and read again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
