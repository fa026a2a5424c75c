"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote, so a run can go on from any
stage. Stages are functions of (spark, docs, folder) and return a DataFrame;
all but the last return the columns of `documents`.

Null and empty texts have no language and go in the first stage. Rows that repeat
are near duplicates of each other if their ids differ; rows that share an id are
judged by their own text. Rows without an id never count as repeats. An empty table
gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.llm import languages, mixing, packing, simhash, suffixes
from segdrivers.session import checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have a language, or several; texts without a letter go."""
    return languages.keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one of smallest id."""
    return simhash.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings of 50 bytes or more that an earlier one has."""
    # without the column that changes, all steps read the same columns, and Spark shuffles the texts once
    left = suffixes.drop_repeated_strings(docs.drop("n_chars"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of `folder`, each written to the session's shared checkpoint folder."""
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
