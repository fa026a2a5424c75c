"""Each operator over the `documents` table of a folder, with the parameters it has in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.llm import (
    digests, document_quality, filter_audit, languages, lengths, licenses, mixing, packing, passages, quality_rules,
    simhash, spellings, suffixes,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _remainder(divisor: int):
    """Part of a document in a split that does not depend on the order of rows."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mixing.mix(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = document_quality.fit_on(docs, labels.select("doc_id", "quality").filter(_remainder(4) != 2))
    return document_quality.score(docs, model).select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that name one."""
    docs = documents(spark, folder)
    model = languages.fit_on(docs.filter(_remainder(5) != 0))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, folder))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts that decide it."""
    return quality_rules.judge(documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of near duplicates of every document."""
    return simhash.near_duplicates(documents(spark, folder))


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how well it withstands an edit of a quarter of the text."""
    return digests.compare_with_next(documents(spark, folder))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the byte strings that an earlier one has."""
    found = suffixes.cut_repeated_strings(documents(spark, folder))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What any context limit means for the corpus: documents cut and tokens left."""
    return lengths.length_histogram(documents(spark, folder))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages that an earlier one has."""
    return passages.drop_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, step by step, in every order."""
    return filter_audit.audit(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the corpus with its near words, and the usual word that it is a variant of."""
    return spellings.spelling_groups(documents(spark, folder)).select("word", "form", "root", "n", "n_near", "form_n")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or gives notice of."""
    found = licenses.license_notices(documents(spark, folder))
    starts = F.transform("phrases", lambda x: x["at"])
    named = F.array_sort(F.array_distinct(F.transform("phrases", lambda x: x["label"])))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(named, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
