"""Segment tagging: which named slices of the table a row belongs to.

Segments are data, not code paths: a tagged frame carries a `segment` column,
and every later operator groups by it. Overlapping segments (a row is in
'all', its class group, its band and their crossing) are expressed as an
array that is exploded, so one scan tags all nine at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segdrivers.functions import columns as C


def tag_nine(df: DataFrame) -> DataFrame:
    """Explode rows (with class_group and band columns) into one row per segment of the nine."""
    return df.withColumn("segment", F.explode(C.nine_segments("class_group", "band")))


def tag_by(df: DataFrame, key: Column) -> DataFrame:
    """One segment per row, named by `key`; rows whose key is null belong to no segment."""
    return df.withColumn("segment", key.cast("string")).filter(F.col("segment").isNotNull())


def membership(current: DataFrame) -> DataFrame:
    """(response_id, segment) pairs of the nine segments over typed current versions."""
    return tag_nine(current).select("response_id", "segment")
