"""From raw documents to training sequences: each stage works on what the one before it kept.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written as Parquet and read again as the next stage's documents.  All but the
last return the columns of the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm import line_dedup, mixing, near_dedup, packing, quality
from tracescope.session import checkpoint_dir


#: Documents whose word shingles overlap by so many percent are near-duplicates.
SIMILARITY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.drop_low_quality(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cleaned = line_dedup.drop_boilerplate(docs, site="source")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs, percent=SIMILARITY_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop boilerplate lines", drop_boilerplate_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from the documents of a folder of tables.

    Results of the stages go to a new folder under ``spark.checkpoint.dir``, so a
    stage that fails can be started again from what the one before it wrote.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
