"""From raw deliveries and staff amendments to one clean survey table, with rejected and withdrawn sheets set apart.

Each sheet of the input ends in exactly one of three tables:

- `published`: typed and complete, as amended;
- `quarantined`: with the names of the rules that its amended values break;
- `withdrawn`: the ids that staff have taken back.

A rerun replaces all three, so a sheet that has been withdrawn or spoilt since leaves the published table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.plans.drivers import output_root, write_table
from segdrivers.plans.quality import amendment_updates, apply_updates, split_quarantine
from segdrivers.schema import RATING_COLUMNS
from segdrivers.session import store
from segdrivers.sources.current import current_versions
from segdrivers.sources.tables import read_table


def published_columns(clean: DataFrame) -> DataFrame:
    """Clean sheets with label, class group, distance and ratings as numbers; other columns unchanged."""
    return clean.select(
        "response_id", "passenger_id", "flight_id", "submitted_at", "received_at", "channel",
        C.label("satisfaction").alias("label"), "travel_class", C.class_group("travel_class").alias("class_group"),
        "travel_purpose", C.distance("flight_distance").alias("distance"),
        *[C.rating_value(c).alias(c) for c in RATING_COLUMNS], "comment", "n_amendments",
    )


def refresh(responses: DataFrame, amendments: DataFrame, out: str) -> None:
    """Write the three tables under `out`, replacing those of an earlier run."""
    current, updates = current_versions(responses), store(amendment_updates(amendments))
    amended = store(apply_updates(current, updates))
    clean, rejected = split_quarantine(amended)
    withdrawn = updates.filter("withdrawn").select("response_id").join(responses.select("response_id"), "response_id", "left_semi")
    write_table(withdrawn, out, "withdrawn")
    write_table(rejected.select("response_id", "reasons"), out, "quarantined")
    write_table(published_columns(clean), out, "published")


def survey_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the survey tables and return the published one."""
    out = os.path.join(output_root(spark), "survey_refresh")
    refresh(read_table(spark, base, "survey_responses"), read_table(spark, base, "response_amendments"), out)
    return spark.read.parquet(os.path.join(out, "published"))
