"""Train/test splits.

With a key column the split is the keyed hash rule (`functions.columns.is_train`):
reproducible on any partitioning and in any engine. Without one it falls back
to `randomSplit`, whose result depends on the input's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from segdrivers.functions import columns as C


def split(df: DataFrame, key: str | None = "response_id", fraction: float = 0.7, seed: int = 10):
    """(train, test) frames: keyed hash split on `key`, or randomSplit when key is None."""
    if key is None:
        return tuple(df.randomSplit([fraction, 1.0 - fraction], seed=seed))
    bound = format(min(int(fraction * 2**32), 2**32 - 1), "08x")
    flag = C.hash_fraction_below(key, str(seed), bound)
    return df.filter(flag), df.filter(~flag)


def with_split_flag(df: DataFrame, key: str = "response_id") -> DataFrame:
    """Add the boolean `is_train` column of the default 70/30 keyed split."""
    return df.withColumn("is_train", C.is_train(key))


__all__ = ["split", "with_split_flag"]
