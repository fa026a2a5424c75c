"""Passenger profile versions: latest profile, validity intervals, profile at submission.

The profile export adds a row per change. Versions of one passenger are few,
so windows keyed by passenger_id are bounded; the join of responses to the
profile valid at submission is an as-of join, salted because the shared
guest profile holds about a tenth of all responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segdrivers.operators.joins import as_of_join
from segdrivers.sources.tables import read_table

PROFILE_COLUMNS = ("display_name", "customer_type", "loyalty_tier", "birth_year", "home_airport")


def current_profiles(passengers: DataFrame) -> DataFrame:
    """One row per passenger_id: the version with the greatest updated_at."""
    w = Window.partitionBy("passenger_id").orderBy(F.col("updated_at").desc())
    return passengers.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def profile_history(passengers: DataFrame) -> DataFrame:
    """One row per (passenger_id, updated_at) with [valid_from, valid_to) and is_current."""
    versions = passengers.dropDuplicates(["passenger_id", "updated_at"])
    w = Window.partitionBy("passenger_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "passenger_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *PROFILE_COLUMNS,
    )


def with_profile_at_submission(responses: DataFrame, passengers: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Attach the profile columns valid at submitted_at (nulls when none), plus has_profile."""
    hist = profile_history(passengers).select(
        "passenger_id", "valid_from", "valid_to", *columns
    ).withColumn("_has_profile", F.lit(True))
    joined = as_of_join(responses, hist, "passenger_id", "submitted_at")
    return joined.drop("valid_from", "valid_to").withColumn(
        "has_profile", F.coalesce(F.col("_has_profile"), F.lit(False))
    ).drop("_has_profile")


def passenger_current_profile(spark: SparkSession, base: str) -> DataFrame:
    """Latest profile of every passenger, all columns as stored."""
    return current_profiles(read_table(spark, base, "passengers"))


def passenger_profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of every profile version (history table written)."""
    import os

    from segdrivers.plans.drivers import output_root

    path = os.path.join(output_root(spark), "profile_history")
    profile_history(read_table(spark, base, "passengers")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PASSENGER_CURRENT_PROFILE_SQL = """
SELECT * FROM passengers
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY updated_at DESC) = 1
"""
