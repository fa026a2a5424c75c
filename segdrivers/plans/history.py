"""What sheets and published rates said before: every change of an answer, and every revision of a month's rate.

Both follow the versions of a sheet, of which there are few, so windows keyed by
response_id stay small. What is counted per month is summed before any window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.plans.drivers import output_root, write_table
from segdrivers.schema import AMENDABLE_COLUMNS
from segdrivers.sources.current import current_versions
from segdrivers.sources.tables import read_table

# ---------------------------------------------------------------- changes of answers

SURVEY_CHANGE_LOG_SQL = """
WITH versions AS (
  SELECT response_id, received_at, unnest(['{names}']) AS column_name, unnest([{columns}]) AS value
  FROM (SELECT DISTINCT ON (response_id, received_at) * FROM survey_responses)
), steps AS (
  SELECT response_id, column_name, 0 AS stage, received_at AS made, NULL::BIGINT AS amendment_id, value FROM versions
  UNION ALL
  SELECT response_id, column_name, 1, amended_at, amendment_id, new_value FROM response_amendments
  WHERE action = 'update' AND column_name IN ('{names}') AND response_id IN (SELECT response_id FROM survey_responses)
), compared AS (
  SELECT *, lag(value) OVER w AS before, row_number() OVER w AS n FROM steps
  WINDOW w AS (PARTITION BY response_id, column_name ORDER BY stage, made, amendment_id)
)
SELECT response_id, column_name,
       (row_number() OVER (PARTITION BY response_id, column_name ORDER BY n))::INT AS change_no,
       CASE stage WHEN 0 THEN 'resubmission' ELSE 'amendment' END AS source,
       made AS changed_at, amendment_id, before AS old_value, value AS new_value,
       response_id IN (SELECT response_id FROM response_amendments WHERE action = 'withdraw') AS withdrawn
FROM compared WHERE n > 1 AND value IS DISTINCT FROM before
""".format(names="','".join(AMENDABLE_COLUMNS), columns=", ".join(AMENDABLE_COLUMNS))


def _pairs(old: str, new: str):
    """An array of (column_name, old_value, new_value), one for each text column that differs."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{old}.{c}").alias("old_value"), F.col(f"{new}.{c}").alias("new_value"))
        for c in AMENDABLE_COLUMNS
    ])
    return F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))


def change_log(responses: DataFrame, amendments: DataFrame) -> DataFrame:
    """One row for each time that the value of a text column changed, by resubmission or by staff.

    Staff updates follow the last version, in the order in which they were made.
    Sheets that never changed are not spread out into columns.
    """
    by_version = Window.partitionBy("response_id").orderBy("received_at")
    versions = responses.dropDuplicates(["response_id", "received_at"]).select(
        "response_id", "received_at", F.struct(*AMENDABLE_COLUMNS).alias("now"))
    resubmitted = (
        versions.withColumn("before", F.lag("now").over(by_version))
        .filter("before IS NOT NULL")
        .select("response_id", F.lit("resubmission").alias("source"), F.col("received_at").alias("changed_at"),
                F.lit(None).cast("long").alias("amendment_id"), F.inline(_pairs("before", "now")))
    )

    updates = amendments.filter((F.col("action") == "update") & F.col("column_name").isin(*AMENDABLE_COLUMNS))
    last = current_versions(responses.join(updates.select("response_id"), "response_id", "left_semi"))
    values = F.create_map(*[x for c in AMENDABLE_COLUMNS for x in (F.lit(c), F.col(c))])
    by_update = Window.partitionBy("response_id", "column_name").orderBy("amended_at", "amendment_id")
    amended = (
        updates.join(last.select("response_id", values.alias("received")), "response_id")
        .withColumn("first", F.row_number().over(by_update) == 1)
        .withColumn("old_value", F.when(F.col("first"), F.col("received")[F.col("column_name")]).otherwise(F.lag("new_value").over(by_update)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("response_id", F.lit("amendment").alias("source"), F.col("amended_at").alias("changed_at"), "amendment_id",
                "column_name", "old_value", "new_value")
    )

    in_order = Window.partitionBy("response_id", "column_name").orderBy(F.col("source").desc(), "changed_at", "amendment_id")
    withdrawn = amendments.filter("action = 'withdraw'").select("response_id", F.lit(True).alias("withdrawn")).distinct()
    return (
        resubmitted.unionByName(amended)
        .withColumn("change_no", F.row_number().over(in_order))
        .join(withdrawn, "response_id", "left")
        .select("response_id", "column_name", "change_no", "source", "changed_at", "amendment_id", "old_value", "new_value",
                F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"))
    )


def survey_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the log of all changes made to answer sheets, and return it."""
    log = change_log(read_table(spark, base, "survey_responses"), read_table(spark, base, "response_amendments"))
    return spark.read.parquet(write_table(log, os.path.join(output_root(spark), "history"), "change_log"))


# ---------------------------------------------------------------- revisions of monthly rates

MONTHLY_RATE_REVISIONS_SQL = """
WITH instants AS (
  SELECT unnest(generate_series(
    date_trunc('month', least(min(submitted_at), min(received_at))),
    date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
  FROM survey_responses
), known AS (
  SELECT i.as_of, r.submitted_at, r.satisfaction FROM instants i JOIN survey_responses r ON r.received_at < i.as_of
  QUALIFY row_number() OVER (PARTITION BY i.as_of, r.response_id ORDER BY r.received_at DESC) = 1
), counted AS (
  SELECT strftime(submitted_at, '%Y-%m') AS month, as_of, count(*)::BIGINT AS n_responses,
         (count(*) FILTER (WHERE satisfaction = 'Satisfied'))::BIGINT AS n_satisfied
  FROM known WHERE date_trunc('month', submitted_at) < as_of GROUP BY ALL
)
SELECT *, n_satisfied / n_responses AS satisfied_rate,
       n_satisfied / n_responses - lag(n_satisfied / n_responses) OVER (PARTITION BY month ORDER BY as_of) AS change
FROM counted
"""


def rate_revisions(responses: DataFrame) -> DataFrame:
    """Each month's satisfied rate as it was known at the start of every later month.

    A version counts from the month after it arrived until a later one replaces
    it. So it adds one where it comes in and takes one away where it goes, and
    running totals of these few sums give the counts at every instant.
    """
    versions = responses.select("response_id", "received_at", "submitted_at", C.label("satisfaction").alias("label"))
    by_version = Window.partitionBy("response_id").orderBy("received_at")
    spans = versions.dropDuplicates(["response_id", "received_at"]).select(
        C.month_number("submitted_at").alias("month"), "label",
        (F.greatest(C.month_number("submitted_at"), C.month_number("received_at")) + 1).alias("comes"),
        (C.month_number(F.lead("received_at").over(by_version)) + 1).alias("goes"),
    ).filter("goes IS NULL OR comes < goes")
    step = lambda at, n: F.struct(F.col(at).alias("instant"), F.lit(n).alias("n"), (F.col("label") * n).alias("satisfied"))
    steps = (
        spans.select("month", F.inline(F.array(step("comes", 1), step("goes", -1))))
        .filter("instant IS NOT NULL").groupBy("month", "instant").agg(F.sum("n").alias("n"), F.sum("satisfied").alias("satisfied"))
    )
    last = responses.agg((C.month_number(F.max("received_at")) + 1).alias("last"))  # one row
    instants = (
        steps.select("month").distinct().join(F.broadcast(last)).filter("month < last")
        .select("month", F.explode(F.sequence(F.col("month") + 1, F.col("last"))).alias("instant"))
    )
    so_far = Window.partitionBy("month").orderBy("instant")
    counts = instants.join(steps, ["month", "instant"], "left").select(
        "month", "instant",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n_responses"),
        F.coalesce(F.sum("satisfied").over(so_far), F.lit(0)).alias("n_satisfied"),
    ).filter("n_responses > 0")
    rates = counts.withColumn("satisfied_rate", F.col("n_satisfied") / F.col("n_responses"))
    year, month = lambda m: F.floor(F.col(m) / 12).cast("int"), lambda m: F.col(m) % 12 + 1
    zero = F.lit(0)
    return rates.select(
        F.format_string("%04d-%02d", year("month"), month("month")).alias("month"),
        F.make_timestamp(year("instant"), month("instant"), F.lit(1), zero, zero, zero, F.lit("UTC")).alias("as_of"),
        "n_responses", "n_satisfied", "satisfied_rate",
        (F.col("satisfied_rate") - F.lag("satisfied_rate").over(so_far)).alias("change"),
    )


def monthly_rate_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How each month's satisfied rate changed after it was first published."""
    return rate_revisions(read_table(spark, base, "survey_responses"))
