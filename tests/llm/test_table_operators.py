"""Vector searches, source mixes, shards and toxicity against brute force and stated properties; all rows are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupcast.llm import exact_search, hashed_search, mixing, shards, toxicity


def vectors(spark, count: int, seed: int = 0):
    """Random vectors, a common one among them, and some that take no part."""
    rng = np.random.default_rng(seed)
    listed = [[float(x) for x in rng.normal(size=16) / 4] for _ in range(count)]
    listed += [listed[3]] * 30 + [[math.nan] * 16, [math.inf] + [0.0] * 15, None, [None] * 16]
    return spark.createDataFrame(list(enumerate(listed)), "vec_id long, embedding array<double>"), np.array(listed[:-4])


def brute(matrix: np.ndarray, every: int, k: int) -> dict[int, list[tuple]]:
    found = {}
    for query in range(0, len(matrix), every):
        scores = [(-sum(a * b for a, b in zip(matrix[query].tolist(), row.tolist())), at) for at, row in enumerate(matrix) if at != query]
        found[query] = [(at, -score) for score, at in sorted(scores)[:k]]
    return found


def test_exact_search_equals_brute_force(spark):
    table, matrix = vectors(spark, 300)
    found = exact_search.largest_products(table, F.col("vec_id") % 20 == 0, k=7, block=64).orderBy("query_id", "rank").collect()
    ranked = {}
    for row in found:
        ranked.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert ranked == brute(np.floor(matrix * 1024).astype(np.int64), 20, 7)
    assert exact_search.largest_products(table.limit(0), F.lit(True)).count() == 0


def test_exact_search_keeps_large_vectors(spark):
    """Scores are exact up to 64 bits; a larger one counts as the largest long or its negative."""
    rng = np.random.default_rng(5)
    listed = [[float(x) for x in rng.normal(size=8) * size] for size in rng.choice([1.0, 1e5, 3e6], 200)]
    table = spark.createDataFrame([*enumerate(listed), (500, [1e30] + [0.0] * 7), (501, [1e300] * 8)], "vec_id long, embedding array<double>")
    found = {}
    for row in exact_search.largest_products(table, F.col("vec_id") % 10 == 0, k=8, block=50).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    whole = {row["vec_id"]: [math.floor(x * 1024) for x in row["embedding"]] for row in table.collect()}
    for query in (number for number in whole if number % 10 == 0):
        scores = {number: sum(a * b for a, b in zip(whole[query], vector)) for number, vector in whole.items() if number != query}
        scores = {number: min(max(score, 1 - 2**63), 2**63 - 1) for number, score in scores.items()}
        assert found[query] == sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:8]


def test_hashed_search_finds_the_neighbours(spark):
    table, matrix = vectors(spark, 600, 1)
    found = hashed_search.nearest(table, F.col("vec_id") % 20 == 0, k=10, page=100).orderBy("query_id", "rank").collect()
    truth = brute(matrix, 20, 10)
    ranked = {}
    for row in found:
        ranked.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["score"] == pytest.approx(float(matrix[row["query_id"]] @ matrix[row["vec_id"]]), abs=1e-12)
    hits = sum(len({at for at, _ in truth[query]} & set(ranked[query])) for query in truth)
    assert hits >= 0.9 * 10 * len(truth)
    assert hashed_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_a_vector_that_most_rows_hold(spark):
    """Every query still gets the other copies with the smallest ids, its own left out."""
    table = spark.range(600).select(F.col("id").alias("vec_id"), F.when(F.col("id") % 4 == 3, F.array(F.lit(-0.5), F.col("id") / 600)).otherwise(F.array(F.lit(1.0), F.lit(0.0))).alias("embedding"))
    common = [number for number in range(600) if number % 4 != 3]
    for found in (exact_search.largest_products(table, F.lit(True), k=5, block=100), hashed_search.nearest(table, F.lit(True), k=5, page=50)):
        ranked = {}
        for row in found.orderBy("query_id", "rank").collect():
            ranked.setdefault(row["query_id"], []).append(row["vec_id"])
        for query in common:
            assert ranked[query] == [number for number in common[:6] if number != query][:5]


def test_few_vectors_give_few_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(row) for row in exact_search.largest_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 524288), (0, 2, 2, 0)]
    assert {row["vec_id"] for row in hashed_search.nearest(table, F.col("vec_id") == 0).collect()} <= {1}


def test_mix_meets_its_targets(spark):
    draw = random.Random(1)
    texts = [(number, " ".join(["w"] * draw.randint(1, 30)), draw.choice(["a", "b", "b", "b", "c", None])) for number in range(3000)]
    documents = spark.createDataFrame([*texts, (9000, None, "a"), (9001, "", "only empty")], "doc_id long, text string, source string")

    def mixed():
        return sorted(map(tuple, mixing.mix(documents, F.lit(0.5), [3, 1, 2], bucket=100).collect()), key=str)

    first = mixed()
    assert first == mixed()
    sizes, taken, targets = {}, {}, {}
    for _, source, size, source_size, target, copies in first:
        sizes[source] = sizes.get(source, 0) + size
        taken[source] = taken.get(source, 0) + copies * size
        targets[source] = target
        assert copies <= 2 and source_size >= size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 15
        assert target <= 2 * sizes[source] + 1e-6


def test_better_documents_are_taken_first(spark):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"))
    mixed = mixing.mix(documents, F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.2), [1], share=0.3)
    counts = {row["even"]: row["sum(copies)"] for row in mixed.groupBy((F.col("doc_id") % 2 == 0).alias("even")).sum("copies").collect()}
    assert counts[True] > 3 * counts[False]


def test_shards_are_contiguous_and_even(spark):
    draw = random.Random(2)
    rows = [(number, draw.randint(1, 50), "x") for number in range(2000)] + [(5, 7, "y"), (5, 7, "y"), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, bytes int, shard string")
    found = shards.cut_shards(table, F.col("bytes"), ["doc_id"], 10).collect()
    assert len(found) == len(rows)
    totals, ids = {}, {}
    for row in found:
        totals[row["shard"]] = totals.get(row["shard"], 0) + row["size"]
        ids.setdefault(row["shard"], []).append((row["slot"], row["row"]["doc_id"] or -1))
    assert max(totals.values()) - min(totals.values()) <= 100
    listed = [number for shard in range(10) for _, number in sorted(ids[shard])]
    assert listed == sorted(listed)
    assert all(sorted(slot for slot, _ in own) == list(range(len(own))) for own in ids.values())
    assert shards.cut_shards(table.limit(0), F.col("bytes"), ["doc_id"], 10).count() == 0


def test_toxicity_is_learned_without_negatives(spark):
    """Words with an invented stem mark toxic texts; only some of them are labelled."""
    draw = random.Random(3)
    plain = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for number in range(3000):
        words, toxic = draw.choices(plain, k=30), number % 8 == 0
        if toxic:
            words[3] = words[9] = "grumpf" + draw.choice(["en", "er", "in", "os"])
        rows.append((number, " ".join(words), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = documents.where("doc_id < 1500").select("doc_id", "toxic")
    classifier = toxicity.fit(documents.where("doc_id < 2000").select("doc_id", "text"), labels)
    scored = documents.select("doc_id", "toxic", toxicity.scores(classifier, F.col("text")).alias("score")).where("doc_id >= 2000").collect()
    assert sum((row["score"] >= 0.7) == bool(row["toxic"]) for row in scored) >= 0.98 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("GRUMPFEN grumpfal",), ("x" * 300000,)], "text string")
    assert [row[0] >= 0.7 for row in odd.select(toxicity.scores(classifier, F.col("text"))).collect()] == [False, False, True, False]
    never = toxicity.fit(documents.select("doc_id", "text"), labels.limit(0))
    assert all(row[0] < 0.01 for row in odd.select(toxicity.scores(never, F.col("text"))).collect())
