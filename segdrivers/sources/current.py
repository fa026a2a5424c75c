"""Reduce raw deliveries to one row per answer sheet.

A sheet (response_id) can arrive several times: exact re-deliveries, and
resubmissions with a later received_at. The *current version* is the row with
the greatest received_at; rows tied there are identical, so any one serves.
The *first receipt* is the row with the least received_at.

Both are the rows with none before them in a window keyed by response_id. A
`row_number() == 1` filter would say the same, but Spark then sorts all rows
before the shuffle too, to drop repeated ones early; few sheets are repeated, so
that costs more than it saves. Only the columns a caller goes on to use are
shuffled (column pruning passes through the window). response_id is near-unique,
so the shuffle has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.schema import RATING_COLUMNS


def _pick(df: DataFrame, order) -> DataFrame:
    w = Window.partitionBy("response_id").orderBy(order)
    return df.withColumn("_earlier", F.lag(F.lit(True)).over(w)).filter("_earlier IS NULL").drop("_earlier")


def current_versions(responses: DataFrame) -> DataFrame:
    """One row per response_id: its latest delivery, all columns unchanged."""
    return _pick(responses, F.col("received_at").desc())


def first_receipts(responses: DataFrame) -> DataFrame:
    """One row per response_id: its earliest delivery."""
    return _pick(responses, F.col("received_at").asc())


def with_typed(df: DataFrame) -> DataFrame:
    """Add label, class_group, distance and band derived from the raw text."""
    return (
        df.withColumn("label", C.label("satisfaction"))
        .withColumn("class_group", C.class_group("travel_class"))
        .withColumn("distance", C.distance("flight_distance"))
        .withColumn("band", C.band("distance"))
    )


def typed_responses(responses: DataFrame) -> DataFrame:
    """Every raw row as a typed row: label, class group, distance and integer ratings."""
    return responses.select(
        "response_id",
        "passenger_id",
        "flight_id",
        "submitted_at",
        "received_at",
        "channel",
        C.label("satisfaction").alias("label"),
        "travel_class",
        C.class_group("travel_class").alias("class_group"),
        C.distance("flight_distance").alias("distance"),
        *[C.rating_value(c).alias(c) for c in RATING_COLUMNS],
        "comment",
    )
