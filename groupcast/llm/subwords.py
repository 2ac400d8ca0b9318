"""Byte-pair encoding and decoding with the vocabulary of a SentencePiece model.

Merging pairs gives every prefix of a text exactly one last piece.  So the
encoder walks a text once and stores that piece for each prefix: among the
vocabulary pieces that end there (an automaton finds them), it is the one that
stays apart from the last piece of the prefix before it when the two are merged
together.  Walking back from the end then yields the pieces.

No piece of the vocabulary crosses from a character into a following word
mark, so words are encoded on their own and remembered within a task.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.llm.text import pieces
from groupcast.session import ship_package

MARK = "▁"
SLICE = 2 << 20

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class Remembered(dict):
    """Results of a function, forgotten all at once when ``limit`` of them are held."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value = self.function(key)
        return value


class Subwords:
    """Encoder and decoder of one byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        names = [self.library.id_to_piece(number) for number in range(count)]
        special = [self.library.is_control(n) or self.library.is_unknown(n) or self.library.is_byte(n) for n in range(count)]
        self.ids = {name: number for number, name in enumerate(names) if not special[number]}
        if any(MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the model has pieces that span words")
        self.scores = {name: self.library.get_score(number) for name, number in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_fallback = all(self.library.is_byte(number) for number in self.bytes)
        self.unknown = self.library.unk_id()
        self.prefixed = self.library.normalize("a").startswith(MARK)
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            if self.merge(name) == [name]:
                self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        self.apart = Remembered(lambda pair: self.merge(pair[0] + pair[1]) == [*pair], 300_000)
        self.codes = Remembered(self.encode_unknown, 1 << 21)  # there are fewer characters than that
        self.codes.update({name: np.int32(number).tobytes() for name, number in self.ids.items()})
        self.words = Remembered(lambda word: self.encode_word(MARK + word), 500_000)
        surfaces = [b"" if special[n] else name.encode() for n, name in enumerate(names)]
        for value, number in enumerate(self.bytes):
            if self.library.is_byte(number):
                surfaces[number] = bytes([value])
        surfaces[self.unknown] = " ⁇ ".encode()
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.controls = pa.array([number for number in range(count) if self.library.is_control(number)], pa.int32())

    def merge(self, text: str) -> list[str]:
        """Pieces left when the best-scored neighbouring pair is merged, leftmost first, until none is in the vocabulary."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.scores[pair], -at) for at, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.scores), default=None)
            if best is None:
                break
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode_word(self, word: str) -> bytes:
        """Ids of a text without inner word marks, as 32-bit integers."""
        last: list[str] = [""] * len(word)
        apart = self.apart
        for end, piece in self.automaton.iter(word):
            if not last[end]:
                before = end - len(piece)
                if before < 0 or apart[last[before] or word[before], piece]:
                    last[end] = piece
        found, end = [], len(word) - 1
        while end >= 0:
            piece = last[end] or word[end]
            found.append(self.codes[piece])
            end -= len(piece)
        found.reverse()
        return b"".join(found)

    def encode_unknown(self, character: str) -> bytes:
        """Ids of a character that is not in the vocabulary: its bytes, if the model has them."""
        numbers = [self.bytes[value] for value in character.encode()] if self.byte_fallback else [self.unknown]
        return np.array(numbers, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers."""
        text = self.library.normalize(text)
        words = text.split(MARK)
        if words[0] or "" in words[1:]:  # no mark in front, or several in a row, which may be one piece
            return b"".join(map(self.encode_word, re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", text)))
        return b"".join(map(self.words.__getitem__, words[1:]))

    def encode_column(self, texts: pa.Array) -> pa.Array:
        encoded = [self.encode(text) if text else b"" for text in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in encoded])])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    def decode_column(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; control pieces are silent, and bytes that form no character become U+FFFD each."""
        numbers = ids.flatten()
        if numbers.null_count:
            numbers = numbers.fill_null(self.unknown)
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int64())
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, self.surfaces.take(numbers)), pa.scalar(b"", pa.large_binary()))
        silent = pc.any(pc.is_in(numbers, value_set=self.controls)).as_py()
        try:
            texts = self.decode_slowly(ids) if silent else joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = self.decode_slowly(ids)
        if self.prefixed:
            texts = pc.replace_substring_regex(texts, f"^{MARK}", "")
        return pc.replace_substring(texts, MARK, " ").cast(pa.string())


    def decode_slowly(self, ids: pa.Array) -> pa.Array:
        """As the joined surfaces, but bytes form a character only where no other piece stands between them."""
        texts = []
        for numbers in ids.to_pylist():
            runs = groupby(numbers or [], lambda number: self.library.is_byte(self.unknown if number is None else number))
            joined = [b"".join(self.surfaces[self.unknown if n is None else n].as_py() for n in run).decode("utf-8", "each_byte") for _, run in runs]
            texts.append("".join(joined))
        return pa.array(texts, pa.large_string())


@lru_cache(1)
def subwords(model: bytes) -> Subwords:
    return Subwords(model)


def encode(documents: DataFrame, model: str, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """Encode every whole text with the SentencePiece model at path ``model``.

    Returns one row per input row: ``document`` (a struct of the input's
    columns other than the text), ``ids`` without begin and end ids, and, if
    ``decoded``, ``text`` decoded from those ids.  A null or empty text has no
    ids and decodes to an empty text.  The driver reads the model file; it is
    sent to the tasks with their code.
    """
    ship_package(documents.sparkSession)
    with open(model, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    others = [F.col(f"`{name}`") for name in documents.columns if name != text_column]
    rows = documents.select(F.struct(*others).alias("document"), F.col(text_column).cast("string").alias("text"))
    fields = [rows.schema["document"], T.StructField("ids", T.ArrayType(T.IntegerType()))]
    if decoded:
        fields.append(T.StructField("text", T.StringType()))

    def run(batches):
        coder = subwords(content.value)
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                ids = coder.encode_column(part.column("text"))
                columns = [part.column("document"), ids] + ([coder.decode_column(ids)] if decoded else [])
                yield pa.RecordBatch.from_arrays(columns, [field.name for field in fields])

    return rows.mapInArrow(run, T.StructType(fields))


def decode(encoded: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """Texts of lists of ids: ``document`` (a struct of the input's other columns) and ``text``; a null list is empty."""
    ship_package(encoded.sparkSession)
    with open(model, "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())
    others = [F.col(f"`{name}`") for name in encoded.columns if name != ids_column]
    rows = encoded.select(F.struct(F.lit(True).alias("row"), *others).alias("document"), F.col(ids_column).cast("array<int>").alias("ids"))
    fields = [rows.schema["document"], T.StructField("text", T.StringType())]

    def run(batches):
        coder = subwords(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column("document"), coder.decode_column(part.column("ids"))], ["document", "text"])

    return rows.mapInArrow(run, T.StructType(fields)).withColumn("document", F.col("document").dropFields("row"))
