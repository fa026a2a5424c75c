"""Table readers with declared schemas (no inference, no footer guessing)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from segdrivers.schema import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of the survey export under its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The survey tables of one export folder, read lazily on access."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
