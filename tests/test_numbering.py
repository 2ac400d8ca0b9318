"""Distributed dense numbering equals a global row_number in key order."""

from __future__ import annotations

import gc
import random
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from groupcast.operators.numbering import number_rows
from groupcast.session import checkpoint_root


def test_matches_global_row_number_with_nulls_and_groups(spark):
    rng = random.Random(5)
    words = [None, "", "Retail", "Retail ", "retail", "é", "z", "A"]
    rows = {(rng.choice([1, 2]), rng.choice(words), rng.choice([None, 1, 2, 30])) for _ in range(400)}
    df = spark.createDataFrame(list(rows), "g int, k string, n int").repartition(7)
    got = number_rows(df, ["k", "n"], ["g"], name="uid")
    w = Window.partitionBy("g").orderBy(F.col("k").asc_nulls_first(), F.col("n").asc_nulls_first())
    want = df.withColumn("uid", F.row_number().over(w).cast("int"))
    assert sorted(map(tuple, got.select("g", "k", "n", "uid").collect()), key=str) == sorted(
        map(tuple, want.select("g", "k", "n", "uid").collect()), key=str
    )


def test_binary_string_order(spark):
    df = spark.createDataFrame([("retail",), ("Retail ",), ("Retail",), (None,)], "k string")
    got = {r["k"]: r["uID"] for r in number_rows(df, ["k"]).collect()}
    assert got == {None: 1, "Retail": 2, "Retail ": 3, "retail": 4}


def test_checkpoint_files_go_with_the_last_result_that_reads_them(spark):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def files():
        return {str(f.getPath()) for f in fs.listStatus(root)}

    before = files()
    numbered = number_rows(spark.range(100).selectExpr("id AS k"), ["k"]).filter("k > 10")
    own = files() - before
    assert own and numbered.count() == 89
    del numbered
    deadline = time.monotonic() + 30
    while own & files() and time.monotonic() < deadline:
        gc.collect()
        jvm.System.gc()
        time.sleep(0.2)
    assert not own & files()
