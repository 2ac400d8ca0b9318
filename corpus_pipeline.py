"""From raw documents to subword ids for training, in five stages.

Toxic documents go, one document of each class of near duplicates stays,
passages that an earlier document has are cut, sources are mixed to target
weights, and the result is encoded.  Every stage takes and returns documents;
its result is written before the next one reads it, so a lost executor costs
one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupcast.llm import mixing, near_duplicates, passages, subwords, toxicity
from groupcast.llm.jobs import subword_model, table
from groupcast.session import scratch_path

#: Documents of this score and above are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the ``labels`` table does not find toxic."""
    classifier = toxicity.fit(docs.select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity.scores(classifier, F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id.

    A row that was delivered again, with the same id and text, goes too.  A
    document without an id is compared only with others of its own text.
    """
    classes = near_duplicates.similar_documents(docs.select("doc_id", "text"))
    kept = docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; a document of nothing else stays with an empty text.

    Line breaks and indentation of the remaining text stay as they are.
    """
    cut = passages.remove_repeats(docs, layout=True)
    new = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("document.n_chars"))}
    return cut.select(*(new.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    mixed = mixing.mix(docs, mixing.clean_share(F.col("text")), weights=[3, 1, 2])
    copies = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies")).where("taken_copies > 0")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("taken_id")))
    return taken.withColumn("taken_copies", F.explode(F.sequence(F.lit(1).cast("long"), "taken_copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of each document."""
    return subwords.encode(docs.select("doc_id", "lang", "source", "text"), subword_model()).select("document.*", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("subword ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared checkpoint folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
