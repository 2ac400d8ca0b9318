"""Token files: a corpus as one long run of token ids, packed and in order, for trainers that read ids by position.

A folder of token files is a Parquet table with one row per page.  A page
holds whole documents, about ``PAGE`` bytes of text or a single longer one:

``shard``, ``page``   where it stands: shards follow each other, and pages within a shard
``before``            ids in the shard before this page
``total``             ids in this page
``doc_ids``           its documents, in ascending order
``lengths``           ids of each document, its end id included
``blocks``            for each 256 ids, the position of their first word
``words``             the ids themselves in 64-bit words (see ``simple8b``), little-endian

Pages are written by the tasks that encode them, so nothing needs a second
pass; a document's place in the whole run follows from the totals of the shards
before its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groupcast.llm import simple8b
from groupcast.llm.text import pieces
from groupcast.llm.word_tokens import word_tokens
from groupcast.session import ship_package

#: Bytes of text in a page.
PAGE = 1 << 23
PAGES = "shard int, page int, before long, total long, doc_ids array<long>, lengths array<long>, blocks array<int>, words binary"


def write(documents: DataFrame, tokenizer: str, folder: str, end: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text with the tokenizer (JSON file) at ``tokenizer`` and write token files to ``folder``.

    Each document is followed by the id ``end``; a null or empty text has only
    that.  Documents are in ascending order of ``id_column`` (a long; null
    first), those with the same id in an order that depends on their text
    only.  Other columns play no part.  The driver reads the tokenizer's file
    and sends it to the tasks.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id())

    def run(batches):
        coder = word_tokens(content.value)
        page = before = 0
        for batch in batches:
            for part in pieces(batch, "text", PAGE):
                ids, begins = coder.encode(part.column("text"), end)
                words, blocks = simple8b.encode(ids)
                columns = {
                    "shard": part.column("shard")[:1],
                    "page": pa.array([page], pa.int32()),
                    "before": pa.array([before]),
                    "total": pa.array([len(ids)]),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id")),
                    "lengths": pa.array([np.diff(begins)]),
                    "blocks": pa.array([blocks]),
                    "words": pa.array([words.astype("<u8").tobytes()]),
                }
                yield pa.RecordBatch.from_pydict(columns)
                page += 1
                before += len(ids)

    rows.mapInArrow(run, PAGES).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the token files of ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``: little-endian unsigned 32-bit integers, the end id last.
    """
    ship_package(spark)
    pages = spark.read.schema(PAGES).parquet(folder)
    # One row per shard, of which there are as many as tasks that wrote.
    shards = pages.groupBy("shard").agg(F.sum("total").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    placed = pages.join(F.broadcast(shards), "shard").select((F.col("shard_start") + F.col("before")).alias("start"), "total", "doc_ids", "lengths", "blocks", "words")

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                start, total, doc_ids, lengths, blocks, words = (batch.column(name)[row] for name in batch.schema.names)
                ids = simple8b.decode(np.frombuffer(words.as_buffer(), "<u8"), blocks.values.to_numpy(), total.as_py()).astype("<u4")
                counts = lengths.values.to_numpy()
                begins = np.concatenate([[0], np.cumsum(counts)])
                found = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(begins * 4), pa.py_buffer(ids)])
                columns = [doc_ids.values, pa.array(begins[:-1] + start.as_py()), lengths.values, found.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
