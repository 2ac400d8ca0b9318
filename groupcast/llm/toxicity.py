"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Most text has no label, and unlabelled text holds toxic documents too.  The
classifier therefore never sees a negative label.  It minimises the
non-negative positive-unlabelled risk: the loss on unlabelled text taken as
clean, less the part of it that toxic documents must cause at their share of
the data (the class prior), held at zero or above, plus the loss on the toxic
examples at that share.

The features of a text are its words and the beginnings of its words, so that
a known stem counts with an ending that was never seen.  Only the features
that toxic examples have more often than other text are learned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupcast.llm.text import NON_LETTERS, distinct, hash_spans, pieces, split_words, text_bytes
from groupcast.session import checkpoint_root, ship_package

#: Lengths in bytes of the word beginnings that are features.
STEMS = (4, 5, 6, 7)
SLICE = 2 << 20


class Classifier(NamedTuple):
    """Weights of the learned features, sorted by feature hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(Text position, feature hash) pairs of lower-case texts, as often as they occur."""
    data, bounds = text_bytes(texts)
    starts, ends, first = split_words(data, bounds, NON_LETTERS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    texts_of, hashes = [text], [hash_spans(data, starts, ends)]
    for length in STEMS:
        longer = ends - starts >= length
        texts_of.append(text[longer])
        # Lengths are told apart, so a stem is another feature than the word that is spelled like it.
        hashes.append(hash_spans(data, starts[longer], starts[longer] + length) + np.uint64(length))
    return np.concatenate(texts_of), np.concatenate(hashes)


def known(found: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and where those are."""
    at = np.minimum(np.searchsorted(vocabulary, found), max(len(vocabulary) - 1, 0))
    inside = vocabulary[at] == found if len(vocabulary) else np.zeros(len(found), bool)
    return inside, at[inside]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1000, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss, by Adam over all examples.

    Both matrices hold an example a row.
    """
    columns = positive.shape[1]
    values = np.zeros(columns + 1)
    values[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for number in range(1, rounds + 1):
        on_positive, on_unlabelled = (sigmoid(m @ values[:-1] + values[-1]) for m in (positive, unlabelled))
        as_clean = -np.log1p(-np.minimum(on_unlabelled, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(on_positive, 1 - 1e-12)).mean()
        slope = np.zeros_like(values)

        def add(matrix: np.ndarray, errors: np.ndarray) -> None:
            slope[:-1] += errors @ matrix
            slope[-1] += errors.sum()

        if as_clean >= 0:
            add(positive, prior * (on_positive - 1) / len(positive))
        sign = 1 if as_clean >= 0 else -1  # a negative risk is overfitting: climb out of it
        add(unlabelled, sign * on_unlabelled / len(unlabelled))
        add(positive, -sign * prior * on_positive / len(positive))
        slope[:-1] += decay * values[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values -= rate * (mean / (1 - 0.9**number)) / (np.sqrt(square / (1 - 0.999**number)) + 1e-8)
    return values[:-1], float(values[-1])


def appearances(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """In how many of all texts each of the ``wanted`` features (sorted hashes) occurs: ``feature`` and ``other``."""
    sought = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        counts = np.zeros(len(sought.value), np.int64)
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                texts, hashes = features(pc.utf8_lower(part.column("text")))
                inside, at = known(hashes, sought.value)
                counts += np.bincount(distinct(texts[inside], at)[1], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(sought.value[found].view(np.int64)), pa.array(counts[found])], ["feature", "other"])

    return documents.mapInArrow(count, "feature long, other long").groupBy("feature").agg(F.sum("other").alias("other"))


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", toxic_column: str = "toxic", most: int = 2000, size: int = 150) -> Classifier:
    """Learn from documents whose id has the label 1 in ``labels``, and from unlabelled text.

    About ``most`` toxic documents at most, and twice as many drawn from all
    documents whatever their label, are read, chosen by a hash of their id; the
    driver holds only their common features.  How often each of these occurs at
    all is counted in every document.  The
    share of toxic documents among the labelled ones is the class prior.  An id
    that is labelled twice counts as toxic if one label says so.  Without
    toxic examples, the classifier gives every text a score near 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    never = Classifier(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    once = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(toxic_column).alias("label"))
    known_ids = documents.select(F.col(id_column).alias("id")).join(once, "id", "left").withColumn("toxic", F.coalesce(F.col("label") == 1, F.lit(False)))
    toxic_rows, labelled_rows, rows = known_ids.agg(F.sum(F.col("toxic").cast("long")), F.count("label"), F.count(F.lit(1))).first()
    if not toxic_rows:
        return never
    prior = float(np.clip(toxic_rows / labelled_rows, 0.001, 0.9))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    drawn = known_ids.select("id", (F.col("toxic") & (draw < most / toxic_rows)).alias("toxic"), (1 - draw < 2 * most / rows).alias("unlabelled"))
    drawn = drawn.where("toxic or unlabelled").distinct()
    # About three times ``most`` ids, whatever the size of the data.
    drawn = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "id")

    def extract(batches):
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                texts, hashes = distinct(*features(pc.utf8_lower(part.column("text"))))
                cuts = np.searchsorted(texts, np.arange(part.num_rows + 1)).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("unlabelled"), listed], ["toxic", "unlabelled", "features"])

    listed = drawn.mapInArrow(extract, "toxic boolean, unlabelled boolean, features array<long>").checkpoint()
    positives = listed.agg(F.sum(F.col("toxic").cast("long"))).first()[0] or 0
    # A feature of a few texts says nothing.  The drawn texts bound how many there are.
    times = listed.where("toxic").select(F.explode("features").alias("feature")).groupBy("feature").agg(F.count(F.lit(1)).alias("toxic")).where(F.col("toxic") >= max(5, positives // 100))
    others = appearances(documents.select(F.col(text_column).alias("text")), np.sort(times.select("feature").toPandas()["feature"].to_numpy(np.int64).view(np.uint64)))
    # By the prior, most texts that have a learned feature are toxic.
    lift = (F.col("toxic") / max(positives, 1)) / ((F.coalesce("other", F.lit(0)) + 1) / (rows + 1))
    chosen = times.join(others, "feature", "left").where(prior * lift > 0.5)
    chosen = chosen.orderBy(F.desc(F.log(lift) * F.sqrt("toxic")), "feature").limit(size).toPandas()["feature"]
    vocabulary = np.sort(chosen.to_numpy(np.int64).view(np.uint64))

    def select(batches):
        for batch in batches:
            column = batch.column("features")
            text = np.repeat(np.arange(batch.num_rows), np.diff(column.offsets.to_numpy()))
            inside, at = known(column.flatten().to_numpy().view(np.uint64), vocabulary)
            cuts = np.searchsorted(text[inside], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("unlabelled"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(at.astype(np.int32)))], ["toxic", "unlabelled", "at"])

    rows = listed.mapInArrow(select, "toxic boolean, unlabelled boolean, at array<int>").toPandas()
    matrix = np.zeros((len(rows), len(vocabulary)), np.float32)
    for row, at in enumerate(rows["at"]):
        matrix[row, at] = 1
    positive, unlabelled = matrix[rows["toxic"].to_numpy(bool)], matrix[rows["unlabelled"].to_numpy(bool)]
    if not len(positive) or not len(unlabelled):
        return never
    return Classifier(vocabulary, *descend(positive, unlabelled, prior))


def scores(classifier: Classifier, text: Column) -> Column:
    """Each whole text's probability of being toxic.

    A null text counts as empty; an empty text gets the score of a text without
    any learned feature.
    """

    def run(column: pa.Array) -> pa.Array:
        found = []
        for part in pieces(pa.RecordBatch.from_arrays([column], ["text"]), "text", SLICE):
            texts, hashes = features(pc.utf8_lower(part.column("text")))
            inside, at = known(hashes, classifier.features)
            having, at = distinct(texts[inside], at)
            found.append(sigmoid(np.bincount(having, classifier.weights[at], part.num_rows) + classifier.bias))
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return F.arrow_udf(run, "double")(text)
