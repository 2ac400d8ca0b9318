"""Token files, their integer coding and the word-by-word encoder against the tokenizers library; all texts are made up."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from groupcast.llm import simple8b, token_files
from groupcast.llm.word_tokens import WordTokens
from groupcast.session import scratch_path

ODD = [
    "", None, " ", "Don't  stop'TIS  a|b <|endoftext|>x", "naïve É é ΣΑΣ İi x", "abc123-45.6!!??ab", "\x00\x01a\x7fb \x1c c", "a\x85b", "日本語 テスト 12٣",
    "x" * 5000, "A\tB\x0bC\nD\r\nE", "éa b́ = ̸", "l×m x÷y ÀB,Ç9ñ»,«", "😀😀 ok", "the the the",
]


def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library(texts, end: int = 2) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(model())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for text in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=700))
def test_coding_gives_the_values_back(values):
    words, blocks = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words, blocks, len(values)).tolist() == values
    assert len(blocks) == -(-len(values) // simple8b.BLOCK)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("aBz09 .,'|<>\n\té×ßǅ̸́ 中")), min_size=1, max_size=5))
def test_words_are_encoded_like_whole_texts(texts):
    ids, begins = ENCODER.encode(pa.array(texts, pa.string()), 2)
    assert [ids[low:high].tolist() for low, high in zip(begins, begins[1:])] == library(texts)


with open(model(), encoding="utf-8") as file:
    ENCODER = WordTokens(file.read())


@pytest.mark.parametrize("copies", [1, 40])
def test_files_hold_every_document_in_order(spark, copies):
    texts = ODD * copies
    rows = [(7 * number % len(texts), text, "en", number) for number, text in enumerate(texts)]
    folder = scratch_path(spark, "token-files")
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string, shard string, start long"), model(), folder, end=2)
    found = sorted(map(tuple, token_files.read(spark, folder).collect()))
    expected, start = [], 0
    ordered = sorted(rows, key=lambda row: row[0])
    for row, ids in zip(ordered, library([row[1] for row in ordered])):
        expected.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [(doc_id, start, count, zlib.crc32(ids)) for doc_id, start, count, ids in found] == expected


def test_repeated_and_missing_ids_keep_their_own_place(spark):
    folder = scratch_path(spark, "token-files")
    rows = [(None, "a b"), (3, "c"), (3, "c"), (3, "d e f"), (None, None)]
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string"), model(), folder, end=2)
    found = sorted(token_files.read(spark, folder).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == [None, None, 3, 3, 3]
    assert [row["start"] for row in found] == np.cumsum([0] + [row["n_tokens"] for row in found])[:-1].tolist()
    assert sum(row["n_tokens"] for row in found) == 12


def test_an_empty_table_gives_no_documents(spark):
    folder = scratch_path(spark, "token-files")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), model(), folder, end=2)
    assert token_files.read(spark, folder).count() == 0
