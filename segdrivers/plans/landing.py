"""Landing jobs over the survey tables: current-version tables, merges and partitioned publishes."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from segdrivers.plans.drivers import output_root
from segdrivers.sources import delivery
from segdrivers.sources.current import current_versions, typed_responses
from segdrivers.sources.tables import read_table


def dedupe_responses(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every answer sheet, all 25 raw columns unchanged."""
    return current_versions(read_table(spark, base, "survey_responses"))


def load_typed_responses(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row typed (label, class group, distance, integer ratings); typed table written."""
    typed = typed_responses(read_table(spark, base, "survey_responses"))
    path = os.path.join(output_root(spark), "typed_responses")
    typed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_response_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge deliveries one received date at a time into a keyed response table; returns its rows.

    Every input folder has a target table of its own.
    """
    target = os.path.join(output_root(spark), "response_merge", hashlib.sha256(base.encode()).hexdigest()[:16])
    delivery.merge_by_day(spark, read_table(spark, base, "survey_responses"), target)
    return delivery.merged_table(spark, target)


def write_responses_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Publish current sheets partitioned by submission month; returns per-month counts."""
    path = os.path.join(output_root(spark), "responses_by_month")
    return delivery.write_by_month(dedupe_responses(spark, base), path)


DEDUPE_RESPONSES_SQL = """
SELECT * FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
"""
