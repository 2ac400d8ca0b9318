"""Jobs over a folder of tables: each applies one operator to its whole table and returns a compact result per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupcast.llm import exact_search, hashed_search, html, language, manifest, mixing, near_duplicates, passages, shards, subwords, token_files, toxicity, whitening
from groupcast.llm.language import held_out
from groupcast.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def subword_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def subword_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of subword ids, with hashes of the ids and of the text decoded from them."""
    coded = subwords.encode(table(spark, folder, "documents").select("doc_id", "text"), subword_model(), decoded=True)
    return coded.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and length in token files written from all documents, with a checksum of its ids."""
    files = scratch_path(spark, "token-files")
    token_files.write(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), files, end=2)
    return token_files.read(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    documents = table(spark, folder, "documents")
    held = held_out("doc_id", 4, 2)
    profiles = language.fit_profiles(documents.where(~held).select("doc_id", "text", "lang"))
    found = language.identify(documents.select("doc_id", "text"), profiles)
    return found.select("document.doc_id", F.col("lang").alias("lang_pred"), "score").select("doc_id", held.alias("held_out"), "lang_pred", "score")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products with every hundredth vector."""
    return exact_search.largest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors that hashing finds for every twentieth vector."""
    return hashed_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen strongest whitened components of each vector, in steps of 1/64, with the measures of the fit."""
    rows = table(spark, folder, "embeddings").select("vec_id", whitening.steps_of(F.col("embedding"), 64, 1_000_000).alias("steps"))
    found = whitening.whiten(rows.where("steps is not null"), F.col("steps"))
    parts = found.select("row.vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates (five-word runs, similarity 0.8) and how many documents it is linked to."""
    return near_duplicates.similar_documents(table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = html.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(table(spark, folder, "documents"), mixing.clean_share(F.col("text")), weights=[3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words and more that an earlier document has."""
    cut = passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for each document: 40 runs of ids with nearly equal bytes."""
    text = F.col("text")
    rows = table(spark, folder, "documents").select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    cut = shards.cut_shards(rows, F.col("size"), ["doc_id"], 40)
    return cut.select("row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's Merkle proof in a manifest by language; a third of the proofs is tried on texts whose capitals were made small."""
    documents = table(spark, folder, "documents")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.digest_of([*others, small]))
    rows = documents.select("doc_id", "lang", manifest.digest_of([*others, F.col("text")]).alias("leaf"), tampered.alias("tampered"))
    proven = manifest.certify(rows, F.col("leaf"), F.col("lang"), ["doc_id"], scratch_path(spark, "merkle-log"))
    folded = manifest.fold(F.coalesce("row.tampered", "digest"), F.col("steps"))
    proven = proven.select("row.doc_id", F.col("digest").alias("leaf"), F.col("tree_root").alias("subroot"), "root", manifest.siblings_digest(F.col("steps")).alias("proof_sha256"), folded.alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of two thirds of the documents."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held = held_out("doc_id", 3, 1)
    classifier = toxicity.fit(documents.where(~held), table(spark, folder, "labels").where(~held))
    scored = documents.select("doc_id", toxicity.scores(classifier, F.col("text")).alias("score"))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
