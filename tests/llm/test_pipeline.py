"""The corpus pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.conftest import data_dir


def test_every_stage_takes_effect(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    again = corpus_pipeline.drop_near_duplicates(spark, docs.where(F.length("text") > 500), folder)
    assert again.count() > 0


def test_rows_delivered_twice_stay_once(spark):
    text = "these words were made up for a test of repeated rows and say nothing else"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "another text"), (3, "another text"), (4, None), (None, "no id"), (None, "no id")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, text), (3, "another text"), (4, None), (None, "no id")]


def test_cutting_passages_keeps_the_layout(spark):
    passage = "these thirteen words\n\twere made up for a test of\nrepeated passages only"
    texts = [f"def f():\n\treturn  1\n\n{passage}\n", f"\n one\r\n  naïve {passage}\n\nend\t", f" {passage}\n", "a\n\n  b\n", " \n", None, ""]
    docs = spark.createDataFrame([(at, text, len(text or "")) for at, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {row["doc_id"]: (row["text"], row["n_chars"]) for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    wanted = [texts[0], "\n one\r\n  naïve \n\nend\t", "", *texts[3:]]
    assert found == {at: (text, len(text or "")) for at, text in enumerate(wanted)}


def test_run_returns_ids(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert {"doc_id", "ids", "n_tokens"} <= set(found.columns)
    assert found.where(F.size("ids") != F.col("n_tokens")).count() == 0
    assert found.count() > 50
