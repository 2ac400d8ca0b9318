"""Removal of passages that an earlier document already has.

Every run of ``width`` consecutive words is hashed (Rabin-Karp) and counted
over all documents.  A run that also starts in a document with a smaller id is
repeated; the repeated runs of a document merge into maximal intervals, and the
words in them go.

The documents are dealt into groups of about ``group_bytes`` by a hash of their
id.  Each group sends every distinct run hash once, with the smallest id that
has it, to the hash's own range, where the smallest id overall is found.  A
passage that a third of all documents share so reaches its range once per
group, not once per document.  One bit per hash comes back, and the group's
documents are cut by it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.llm.text import hash_spans, join_words, pack, rolling, spans, split_words, text_bytes, unpack
from groupcast.session import ship_package

LAST_ID = np.iinfo(np.int64).max


class Runs:
    """The word runs of one group of documents, with each distinct hash and the smallest id that has it."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray, width: int):
        self.data, self.bounds = text_bytes(texts)
        self.starts, self.ends, self.first = split_words(self.data, self.bounds)
        hashes, begins = rolling(hash_spans(self.data, self.starts, self.ends), self.first, width)
        text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        self.word = np.arange(len(hashes)) + (self.first[:-1] - begins[:-1])[text]
        self.id = ids.cast(pa.int64()).fill_null(LAST_ID).to_numpy()[text]
        order = np.argsort(hashes)
        ordered = hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.hashes = ordered[new]
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.smallest = np.minimum.reduceat(self.id[order], np.flatnonzero(new)) if len(order) else self.id


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 13, group_bytes: int = 4 << 20, layout: bool = False) -> DataFrame:
    """Cut from each document the word runs that also start in a document with a smaller id.

    Returns one row per input row: ``document`` (a struct of the input's
    columns other than the text, so that no name can clash), ``n_words``,
    ``n_removed``, ``removed`` (maximal intervals of word positions, end
    exclusive) and ``kept_text`` (the other words, joined by one space).  With
    ``layout``, ``kept_text`` is the original text, byte for byte, without what
    stands from the first to the last word of each interval; a text that loses
    all its words is empty, and a null text stays null.

    A null text has no words.  A text of fewer than ``width`` words keeps them
    all.  Rows that share an id never cut each other, and a null id counts as
    the largest.  Ids are integers.
    """
    ship_package(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    groups = size // group_bytes + 1
    others = [F.col(f"`{name}`") for name in documents.columns if name != text_column]
    dealt = documents.select(
        F.pmod(F.xxhash64(id_column), F.lit(groups)).cast("int").alias("part"),
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
        F.struct(*others).alias("document"),
    ).repartition("part")  # a task takes several groups, one after the other

    def send(table: pa.Table) -> pa.Table:
        runs = Runs(table["id"], table["text"], width)
        numbers, cuts = spans(runs.hashes, groups)
        rows = [
            (span, table["part"][0].as_py(), pack(np.diff(runs.hashes[low:high], prepend=np.uint64(0))), pack(runs.smallest[low:high]))
            for span, low, high in zip(numbers, cuts[:-1], cuts[1:])
        ]
        return pa.Table.from_arrays(
            [pa.array([row[at] for row in rows], kind) for at, kind in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["span", "part", "hashes", "ids"],
        )

    def decide(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpack(packed.as_py())) for packed in table["hashes"]]
        ids = np.concatenate([unpack(packed.as_py(), np.int64) for packed in table["ids"]])
        every = np.concatenate(hashes)
        order = np.argsort(every)
        new = np.ones(len(order), bool)
        new[1:] = every[order[1:]] != every[order[:-1]]
        smallest = np.minimum.reduceat(ids[order], np.flatnonzero(new))
        earlier = np.empty(len(order), bool)
        earlier[order] = ids[order] > smallest[np.cumsum(new) - 1]
        bits = np.split(earlier, np.cumsum([len(part) for part in hashes])[:-1])
        return pa.Table.from_arrays(
            [table["part"], table["span"], pa.array([np.packbits(part).tobytes() for part in bits], pa.binary())], ["part", "span", "bits"]
        )

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        runs = Runs(table["id"], table["text"], width)
        numbers, cuts = spans(runs.hashes, groups)
        earlier = np.zeros(len(runs.hashes), bool)
        for at, bits in zip(np.searchsorted(numbers, answers["span"].to_numpy()), answers["bits"]):
            low, high = cuts[at], cuts[at + 1]
            earlier[low:high] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=high - low)
        repeated = earlier[runs.group] | (runs.id > runs.smallest[runs.group])
        edges = np.zeros(len(runs.starts) + 1, np.int64)
        begins = runs.word[repeated]
        edges[begins] += 1
        np.subtract.at(edges, begins + width, 1)
        gone = np.cumsum(edges[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(~gone)])
        words = np.diff(runs.first)
        removed = intervals(gone, runs.first)
        if layout:
            kept = pc.if_else(table["text"].combine_chunks().is_valid(), without(runs, removed), pa.scalar(None, pa.large_string()))
        else:
            kept = join_words(runs.data, runs.starts[~gone], runs.ends[~gone], before[runs.first])
        return pa.Table.from_arrays(
            [table["document"], pa.array(words), pa.array(words - np.diff(before[runs.first])), removed, kept.cast(pa.string())],
            ["document", "n_words", "n_removed", "removed", "kept_text"],
        )

    sent = dealt.groupBy("part").applyInArrow(send, "span int, part int, hashes binary, ids binary")
    answers = sent.groupBy("span").applyInArrow(decide, "part int, span int, bits binary")
    schema = T.StructType(
        [
            dealt.schema["document"],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cut, schema)


def intervals(gone: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal runs of removed words in each text, as positions within the text."""
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begins, ends = gone.copy(), gone.copy()
    begins[1:] &= ~gone[:-1] | (texts[1:] != texts[:-1])
    ends[:-1] &= ~gone[1:] | (texts[1:] != texts[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    offsets = np.searchsorted(begins, first).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array((begins - first[texts[begins]]).astype(np.int32)), pa.array((ends + 1 - first[texts[ends]]).astype(np.int32))], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def without(runs: Runs, removed: pa.ListArray) -> pa.Array:
    """Each text without the removed intervals of words and the white space inside them."""
    offsets = removed.offsets.to_numpy()
    text = np.repeat(np.arange(len(removed)), np.diff(offsets))
    start, end = (removed.values.field(name).to_numpy() + runs.first[text] for name in ("start", "end"))
    whole = (start == runs.first[text]) & (end == runs.first[text + 1])
    low = np.where(whole, runs.bounds[text], runs.starts[start])
    high = np.where(whole, runs.bounds[text + 1], runs.ends[end - 1])
    edges = np.zeros(len(runs.data) + 1, np.int8)
    np.add.at(edges, low, 1)
    np.subtract.at(edges, high, 1)
    kept = runs.data[np.cumsum(edges[:-1], dtype=np.int8) == 0]
    bounds = runs.bounds - np.concatenate([[0], np.cumsum(high - low)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(removed), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(kept)])
