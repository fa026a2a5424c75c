"""Approximate monitoring reports with bounded memory and stated error.

* distinct passengers per month: HyperLogLog++ (`approx_count_distinct`) with
  1% relative standard deviation;
* distance quantiles: Greenwald-Khanna summaries (`percentile_approx`) with a
  rank error well under 1%;
* frequent comment terms: counted exactly, once per term; those above 0.1% of
  all occurrences are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.plans.reports import comment_terms, current
from segdrivers.session import store
from segdrivers.sources.tables import read_table

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
SUPPORT = 0.001


def approx_distinct_passengers_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Rows and approximate distinct passengers per UTC submission month (all raw rows)."""
    resp = read_table(spark, base, "survey_responses").select("submitted_at", "passenger_id")
    return resp.groupBy(C.month_start("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("passenger_id", 0.01).cast("double").alias("approx_passengers"),
    )


def approx_distance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distance quantiles and exact share at or below the cut-off, per class group."""
    cur = current(spark, base, ["class_group", "distance"]).filter(F.col("distance").isNotNull())
    q = F.percentile_approx("distance", list(QUANTILES), 10_000)
    agg = cur.groupBy(F.coalesce("class_group", F.lit("unknown")).alias("class_group")).agg(
        F.count(F.lit(1)).alias("n"),
        q.alias("_q"),
        F.avg((F.col("distance") <= 3000).cast("double")).alias("share_short"),
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return agg.select(
        "class_group", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "share_short"
    )


def approx_top_comment_terms(spark: SparkSession, base: str) -> DataFrame:
    """Up to 50 most frequent comment terms, of those that make up at least SUPPORT of all."""
    terms = comment_terms(current(spark, base, ["response_id", "label", "comment"]))
    counts = store(terms.groupBy("term").agg(F.count(F.lit(1)).alias("approx_count")))
    total = counts.agg(F.coalesce(F.sum("approx_count"), F.lit(0))).first()[0]
    counted = counts.filter(F.col("approx_count") >= F.lit(SUPPORT * total))
    return counted.orderBy(F.col("approx_count").desc(), "term").limit(50)
