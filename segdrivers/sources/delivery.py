"""Landing survey deliveries: CSV files, day-by-day keyed merges, month partitions.

* `read_survey_csv`: CSV files with a header, read under a declared all-text
  schema (no inference pass). Quoted fields may hold commas, quotes and line
  breaks, so records may span lines; each file is then one read task, and
  parallelism comes from the number of delivered files.
* `merge_by_day`: merges deliveries one UTC received date at a time into a
  response table keyed by response_id. Each merged date is written as its own
  partition of a delivery log (overwriting that partition, so a replay is
  harmless) and recorded in a progress table only after its data is written.
  A restart merges the dates that are not recorded, and those whose deliveries
  have changed since, such as late files. The table's current content
  is the greatest received_at per response_id over the log (merge on read),
  which `merged_table` returns.
* `write_by_month`: publishes current sheets partitioned by submission month,
  replacing only the months present in the input (dynamic partition
  overwrite).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segdrivers.functions import columns as C
from segdrivers.schema import RAW_RESPONSE_COLUMNS, SURVEY_CSV, SURVEY_RESPONSES
from segdrivers.sources.current import current_versions

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}
#: Records in one written file: a file whose records may span lines is read by one task.
CSV_RECORDS = 200_000


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV record under `path` as 25 nullable text columns (short records padded with nulls)."""
    return spark.read.options(**CSV_OPTIONS).schema(SURVEY_CSV).csv(path)


def land_survey_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Read delivered CSV files and write them unchanged as a Parquet table; returns the table."""
    read_survey_csv(spark, path).write.mode("overwrite").parquet(table_path)
    return spark.read.schema(SURVEY_CSV).parquet(table_path)


def write_survey_csv(df: DataFrame, path: str) -> None:
    """Write sheets as CSV with a header: ISO-8601 UTC timestamps, empty field for null."""
    out = df.select(
        *[
            F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(c)
            if c in ("submitted_at", "received_at") else F.col(c).cast("string")
            for c in RAW_RESPONSE_COLUMNS
        ]
    )
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}
    as_it_is = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}  # the writer trims by default
    out.write.mode("overwrite").option("maxRecordsPerFile", CSV_RECORDS).options(**options | as_it_is).csv(path)


# ---------------------------------------------------------------- keyed merge by day


def _log_path(target: str) -> str:
    return os.path.join(target, "log")


def _progress_path(target: str) -> str:
    return os.path.join(target, "progress")


def _per_day(deliveries: DataFrame) -> DataFrame:
    """(day, content) of every UTC received date; `content` changes when rows are added or taken away."""
    row = F.xxhash64("response_id", "received_at").cast("decimal(38,0)")
    content = F.concat_ws(":", F.count(F.lit(1)), F.sum(row))
    return deliveries.groupBy(F.to_date(C.in_utc("received_at")).alias("day")).agg(content.alias("content"))


def committed_dates(spark: SparkSession, target: str) -> dict:
    """What each merged date held when it was merged last, by date."""
    try:
        progress = spark.read.schema("day date, content string, at timestamp").parquet(_progress_path(target))
        return {r["day"]: r["content"] for r in progress.groupBy("day").agg(F.max_by("content", "at").alias("content")).collect()}
    except AnalysisException as error:  # no progress table yet
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise


def merge_days(spark: SparkSession, deliveries: DataFrame, target: str, days: dict) -> None:
    """Merge the deliveries received on `days` (UTC date -> content) into the target and record them.

    Each date becomes its own partition of the log holding that date's latest
    copy of every sheet; the dates are recorded as committed only after their
    data is written, so a stop in between replays them harmlessly.
    """
    batch = deliveries.withColumn("batch_day", F.to_date(C.in_utc("received_at"))).filter(F.col("batch_day").isin(list(days)))
    # Within a date only the latest copy of a sheet can win; keep just that.
    w = Window.partitionBy("batch_day", "response_id").orderBy(F.col("received_at").desc())
    batch = batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_day")
        .parquet(_log_path(target))
    )
    recorded = spark.createDataFrame(list(days.items()), "day date, content string").withColumn("at", F.current_timestamp())
    recorded.write.mode("append").parquet(_progress_path(target))


def merge_by_day(
    spark: SparkSession,
    deliveries: DataFrame,
    target: str,
    stop_after: int | None = None,
    days_per_job: int = 31,
) -> int:
    """Merge every received date that is new or has changed, in date order.

    Consecutive pending dates are written `days_per_job` at a time (each still
    its own batch partition). `stop_after` merges at most that many dates, to
    stop and resume later. Returns the number of dates merged in this call.
    """
    done = committed_dates(spark, target)
    found = _per_day(deliveries.filter("received_at IS NOT NULL")).collect()
    todo = sorted((r["day"], r["content"]) for r in found if done.get(r["day"]) != r["content"])[:stop_after]
    for i in range(0, len(todo), days_per_job):
        merge_days(spark, deliveries, target, dict(todo[i : i + days_per_job]))
    return len(todo)


def merged_table(spark: SparkSession, target: str) -> DataFrame:
    """The target's rows: per response_id, the row with the greatest received_at."""
    schema = T.StructType(SURVEY_RESPONSES.fields + [T.StructField("batch_day", T.DateType())])
    log = spark.read.schema(schema).parquet(_log_path(target))
    return current_versions(log.drop("batch_day")).select(*RAW_RESPONSE_COLUMNS)


# ---------------------------------------------------------------- month partitions


def write_by_month(current: DataFrame, path: str) -> DataFrame:
    """Write current sheets partitioned by UTC submission month ('YYYY-MM'), replacing only those months.

    Returns (month, n_rows, n_satisfied) read back from the written partitions.
    """
    spark = current.sparkSession
    out = current.withColumn("month", C.month_text("submitted_at"))
    months = [r[0] for r in out.select("month").distinct().collect()]
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    written = spark.read.parquet(path).filter(F.col("month").isin(months))
    return written.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("satisfaction") == "Satisfied").alias("n_satisfied"),
    )
