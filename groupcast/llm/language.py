"""Language identification by ranked n-gram profiles.

A profile lists a language's most frequent letter n-grams (one to three
letters, word edges included) in order of frequency.  A document's own list is
compared with each profile: the distance is how far its n-grams stand out of
place, and an n-gram that the profile lacks counts as the longest way.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.llm.text import pieces
from groupcast.session import ship_package

UNKNOWN = "und"
SLICE = 1 << 20


@lru_cache(1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(text: str) -> np.ndarray:
    """Every run of one to three letters of a lower-case text as a number of 21 bits a letter; a word edge is a zero."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.zeros(len(points) + 2, np.int64)
    padded[1:-1] = np.where(letters()[points], points, 0)
    before, here, after = padded[:-2], padded[1:-1], padded[2:]
    inner = here > 0
    pairs = np.concatenate([before << 21 | here, (here << 21)[after == 0]])
    pairs = pairs[np.concatenate([inner, inner[after == 0]])]
    return np.concatenate([here[inner], pairs, (before << 42 | here << 21 | after)[inner]])


def ranked(text: str, size: int) -> np.ndarray:
    """The text's ``size`` most frequent n-grams, most frequent first, ties by value."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.lexsort((found, -counts))[:size]]


def fit_profiles(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = 300, per_language: int = 1000) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, in order.

    Learns from rows whose text and language are not null: from all of them, or
    from about ``per_language`` of a language that has more, chosen by a hash
    of the row.  The result is as large as the number of languages.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"), F.xxhash64(*documents.columns).alias("draw"))
    counts = {row["lang"]: row["count"] for row in documents.groupBy(F.col(lang_column).cast("string").alias("lang")).count().dropna().collect()}
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(value) for lang, rows_of in counts.items() for value in (lang, per_language / rows_of)))
    sample = rows.dropna().where(F.pmod("draw", F.lit(1 << 30)) / (1 << 30) < shares[F.col("lang")])

    def count(batches):
        for batch in batches:
            langs, all_texts = batch.column("lang").to_pylist(), pc.utf8_lower(batch.column("text")).to_pylist()
            for lang in sorted(set(langs)):
                texts = [text for text, own in zip(all_texts, langs) if own == lang]
                found, times = np.unique(np.concatenate([grams(text) for text in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(times)], ["lang", "gram", "times"])

    totals = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(listed) for lang, listed in profiles.items()}


def identify(documents: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text", size: int = 300) -> DataFrame:
    """Each document's language: ``document`` (a struct of the input's columns other than the text), ``lang`` and ``score``.

    The score is 1 less the share of the longest possible distance.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    there are no profiles.  Of languages at equal distance, the first by name
    is taken.
    """
    ship_package(documents.sparkSession)
    others = [F.col(f"`{name}`") for name in documents.columns if name != text_column]
    rows = documents.select(F.struct(*others).alias("document"), F.col(text_column).alias("text"))
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[name] for name in names])) if names else np.zeros(0, np.int64)
    places = np.full((len(names), len(known) + 1), -1)
    for at, name in enumerate(names):
        places[at, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = ranked(text, size) if text and names else known[:0]
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        there = places[:, at]
        distances = np.where(there >= 0, np.minimum(np.abs(there - np.arange(len(own))), size), size).sum(axis=1)
        best = int(np.argmin(distances))
        return names[best], float(1 - distances[best] / (size * len(own)))

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                found = [nearest(text) for text in pc.utf8_lower(part.column("text")).to_pylist()]
                langs, scores = zip(*found)
                yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["document", "lang", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["document"], T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the part of the data that no model learns from, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))
