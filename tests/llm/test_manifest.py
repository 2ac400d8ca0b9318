"""The Merkle manifest against a plain construction of the same trees; all rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from groupcast.llm import manifest
from groupcast.session import scratch_path


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[at : at + 8])) for at in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def path(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in tree[:-1]:
        first = place // 8 * 8
        steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
        place //= 8
    return steps


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 129, 513])
def test_positions_follow_the_order_of_completion(leaves):
    at = 0
    for leaf in range(leaves):
        place, level = leaf, 0
        assert manifest.position(0, leaf, leaves) == at
        while level < manifest.height(leaves) and (place % 8 == 7 or leaf == leaves - 1):
            place, level, at = place // 8, level + 1, at + 1
            assert manifest.position(level, place, leaves) == at
        at += 1


@pytest.mark.parametrize("span", [1, 2, 4])
def test_proofs_equal_plain_trees(spark, span):
    """Trees of 1, 9 and 150 leaves, one of them of rows without a name; the input's columns have the names of the result's."""
    rows = [(number * 37 % 160, "é" if number < 150 else None if number < 159 else "a") for number in range(160)]
    table = spark.createDataFrame(rows, "place long, tree string")
    leaf = manifest.digest_of([F.col("place"), F.col("tree")])
    found = manifest.certify(table, leaf, F.col("tree"), ["place"], scratch_path(spark, "log"), span)
    found = found.withColumn("folded", manifest.fold(F.col("digest"), F.col("steps"))).withColumn("wrong", manifest.fold(F.reverse("digest"), F.col("steps")))
    trees = {}
    for place, tree in sorted(rows, key=lambda row: row[0]):
        text = f"{len(str(place))}:{place}" + ("-" if tree is None else f"{len(tree.encode())}:{tree}")
        trees.setdefault(tree, []).append((place, digest(text)))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: levels([node for _, node in trees[name]]) for name in names}
    top = levels([built[name][-1][0] for name in names])
    expected = {}
    for number, name in enumerate(names):
        for at, (place, node) in enumerate(trees[name]):
            expected[place] = (node, built[name][-1][0], top[-1][0], path(built[name], at) + path(top, number), top[-1][0])
    rows = found.collect()
    assert {row["row"]["place"]: (row["digest"], row["tree_root"], row["root"], list(map(tuple, row["steps"])), row["folded"]) for row in rows} == expected
    assert len(rows) == 160 and not any(row["wrong"] == row["root"] for row in rows)


def test_few_and_repeated_rows(spark):
    """A lone row is the root itself; equal rows have their own places; no rows give no proofs."""
    one = spark.createDataFrame([(1, None)], "id long, text string")
    row = manifest.certify(one, manifest.digest_of([F.col("text")]), F.col("text"), ["id"], scratch_path(spark, "log")).first()
    assert row["digest"] == row["tree_root"] == row["root"] == digest("-") and row["steps"] == []
    twice = one.union(one)
    rows = manifest.certify(twice, manifest.digest_of([F.col("id")]), F.lit("x"), ["id"], scratch_path(spark, "log")).collect()
    assert sorted(row["steps"][0]["before"] for row in rows) == ["", digest("1:1")]
    assert manifest.certify(one.limit(0), F.lit("x"), F.lit("x"), ["id"], scratch_path(spark, "log")).count() == 0
