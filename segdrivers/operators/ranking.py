"""Feature ranking by coefficient magnitude, per segment and model.

Each (segment, model) group holds one row per feature slot, so the ranking
window is bounded by the number of features; Spark plans the `rank <= k`
filter as a window group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_features(
    coefficients: DataFrame,
    k: int = 5,
    keys=("segment", "model"),
    by: str = "coefficient",
) -> DataFrame:
    """The k features with the largest |by| per key, rank 1..k, ties by slot; signs kept."""
    w = Window.partitionBy(*keys).orderBy(F.abs(F.col(by)).desc(), F.col("slot").asc())
    ranked = coefficients.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).drop("slot")


def top_feature_arrays(ranking: DataFrame, keys=("segment", "model")) -> DataFrame:
    """keys + top_features: the ranked feature names as one array, in rank order."""
    return ranking.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "feature"))), lambda s: s["feature"]
        ).alias("top_features")
    )
