"""Bounded samples of labelled texts to fit classifiers to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.session import cut_lineage


def texts_of(docs: DataFrame, chosen: DataFrame, characters: int) -> DataFrame:
    """``chosen`` (doc_id, label) with the text of each, in the order of their ids' hashes.

    ``chosen`` has a bounded number of rows, so it goes to every task and no text
    is shuffled but those asked for.  Each label has texts until they have
    ``characters`` characters, whatever the length of any.  Of documents that
    repeat an id the smallest text counts; documents without a text don't.
    """
    found = cut_lineage(
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
        .groupBy("doc_id", "label").agg(F.min("text").alias("text")).withColumn("place", F.xxhash64("doc_id")))
    sizes = found.select("doc_id", "label", "place", F.length("text").alias("n")).toPandas().sort_values(
        ["place", "doc_id"])
    before = sizes.groupby("label")["n"].cumsum() - sizes["n"]
    taken = sizes.loc[before < characters, "doc_id"].tolist()
    return found.where(F.col("doc_id").isin(taken)).orderBy("place", "doc_id").select("doc_id", "label", "text")
