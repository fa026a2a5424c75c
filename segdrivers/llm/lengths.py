"""Exact token counts of a corpus for every context limit, from one histogram of document lengths.

Documents are aggregated by encoded length. Suffix sums over the lengths then
answer, for any limit, how many documents exceed it and how many tokens are
left if every document is cut there, without reading the corpus again.

Null and empty texts have length 0. An empty table gives an empty histogram.
Repeated rows count as often as they appear; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segdrivers.llm.tokens import encoder, read_vocabulary
from segdrivers.session import materialize, small_batches

#: Lengths are summed in blocks first, so that no task sees all of them.
BLOCK = 1024


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of ids of each text; 0 for a null text."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(vocabulary)
        for texts in batches:
            yield pd.Series([len(encode(t)) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means.

    n_tokens, n_docs: the length and how many documents have it.
    docs_up_to, tokens_up_to: documents and tokens of at most this length.
    docs_longer: documents that a limit of n_tokens cuts.
    truncated_total: tokens left if every document is cut at n_tokens.
    share_up_to: share of documents of at most this length (read quantiles off it).
    """
    length = token_count(F.col("text"), vocabulary or read_vocabulary())
    # kept, as two of the sums below start from it, and each would encode the corpus again
    counts = materialize(small_batches(docs).select(length.alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    sums = [F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")]
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = counts.groupBy("block").agg(*sums).select(
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    inside = counts.select(
        "block", "n_tokens", "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("longer"),
        F.sum("n_docs").over(up_to).alias("docs_here"),
        F.sum(F.col("n_docs") * F.col("n_tokens")).over(up_to).alias("tokens_here"),
    )
    whole = inside.join(blocks, F.col("block") == F.col("of_block")).select(
        "n_tokens", "n_docs",
        (F.col("docs_before") + F.col("docs_here")).alias("docs_up_to"),
        (F.col("tokens_before") + F.col("tokens_here")).alias("tokens_up_to"),
        (F.col("docs_after") + F.col("longer")).alias("docs_longer"),
    )
    return whole.select(
        "*",
        (F.col("tokens_up_to") + F.col("n_tokens") * F.col("docs_longer")).alias("truncated_total"),
        (F.col("docs_up_to") / (F.col("docs_up_to") + F.col("docs_longer"))).alias("share_up_to"),
    )


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that at least each share of the documents does not exceed."""
    wanted = histogram.sparkSession.createDataFrame([(float(s),) for s in shares], "share double")
    met = wanted.join(histogram, F.col("share_up_to") >= F.col("share"))
    return met.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens left of the corpus if every document is cut at each limit; exact for any limit."""
    cut = [F.sum(F.col("n_docs") * F.least("n_tokens", F.lit(int(x)))).alias(str(x)) for x in limits]
    wide = histogram.agg(*cut)
    return wide.unpivot([], wide.columns, "context_limit", "tokens").withColumn(
        "context_limit", F.col("context_limit").cast("long"))
