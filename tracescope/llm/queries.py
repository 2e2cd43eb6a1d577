"""Corpus jobs over the tables of a folder: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm import (
    fingerprints, hard_negatives, languages, line_dedup, mixing, near_dedup, neighbours, packing, quality, repeats,
    toxicity, url_filter, vectors, whitening)

#: Addresses that are accepted or rejected whatever the model says of them.
URL_RULES = [
    url_filter.Rule("org", "/", True),
    url_filter.Rule("example.org", "/es/", False),
    url_filter.Rule("example.org", "/en/1", False),
    url_filter.Rule("com", "/fr/", True),
    url_filter.Rule("com", "/de/", False),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether the document is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its address alone."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES).drop("url")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited text of it, and how much they are found alike.

    The edited text has the start of the next document in place of its second half.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_next(docs.withColumn("print", fingerprints.fingerprint(F.col("text"))),
                                  "doc_id", ["text", "print"])
    n = F.length("text")
    cut = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    rows = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print",
                       F.col("next.print").alias("next_print"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "print", "next_print",
                       fingerprints.fingerprint(F.col("edited")).alias("edited_print"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.resemblance(F.col("print"), F.col("next_print")).alias("near_next"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.received(docs).select("doc_id", "source", "size", "source_size", "target", "taken", "block", "shards")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of several lengths."""
    return packing.pack(_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on many pages of its source."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents").select("doc_id", "source", "text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once, as sizes and a digest."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of one embedding in twenty."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from learning, to measure accuracy on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity.score(docs, toxicity.train(docs, labels.where(~held_out))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.score(docs, quality.train(docs)).withColumn("accepted", F.col("score") >= 0.5)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four whitened components of every embedding that vary most."""
    return whitening.whiten(_table(spark, folder, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation as bigint)"))


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document; one in four is held out from learning, to measure accuracy on.

    ``vocabulary`` is a file of word pieces, by default the one for many languages in TOKENIZER_DIR.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = languages.train(docs.where(~held_out), vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return languages.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of one embedding in fifty.

    One label in seven is moved on to the next, as if rows had been labelled wrongly.
    """
    rows = _table(spark, folder, "embeddings").where(vectors.fits(F.col("embedding"))).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        vectors.whole(F.col("embedding")).alias("x"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)
