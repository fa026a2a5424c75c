"""Groups of passengers who answer alike, found from their ratings alone."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.plans.drivers import output_root, write_table
from segdrivers.plans.questionnaire import FEATURES, X, rated_sheets
from segdrivers.session import store
from segdrivers.sources.tables import read_table

#: As many groups as the study has cells of class and distance.
GROUPS = 4
#: k-means can end in a local minimum, so the best of several starts is taken.
STARTS = 6
#: Points, about, from which the starts find their first centres.
START_ROWS = 50_000
#: The centres rest when a pass over all points lowers the squared distances by less than this share.
LEAST_GAIN = 1e-5
MOST_PASSES = 100


def _sums(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each start and centre: the points nearest to it, their summed squared distance and their sum, in one pass."""
    starts, groups, width = centres.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((starts, groups, width + 2))
        for batch in batches:
            x = batch.to_numpy(float)
            rows = np.c_[np.ones(len(x)), np.zeros(len(x)), x]
            for start, own in enumerate(centres):
                distance = (x**2).sum(axis=1)[:, None] - 2 * x @ own.T + (own**2).sum(axis=1)
                nearest = distance.argmin(axis=1)
                rows[:, 1] = distance.min(axis=1)
                sums[start] += (nearest[:, None] == np.arange(groups)).T.astype(float) @ rows
        yield pd.DataFrame({"place": np.arange(sums.size), "value": sums.ravel()})

    found = np.zeros(starts * groups * (width + 2))
    for row in points.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        found[row["place"]] = row["value"]
    return found.reshape(starts, groups, width + 2)


def _first_centres(points: DataFrame, groups: int, starts: int) -> np.ndarray:
    """Centres to start from: k-means over some START_ROWS of the points, from other centres each time."""
    n = points.count()
    some = store(VectorAssembler(inputCols=X, outputCol="features").transform(points.filter(F.rand(3) < START_ROWS / n)).coalesce(1))
    fit = lambda seed: KMeans(k=groups, seed=seed, maxIter=20, tol=1e-3).fit(some).clusterCenters()
    with ThreadPoolExecutor(starts) as pool:
        found = [np.array(c) for c in pool.map(fit, range(starts))]
    return np.array([c if len(c) == groups else np.r_[c, np.repeat(c[:1], groups - len(c), axis=0)] for c in found])


def _nearest(rows: DataFrame, groups: int, starts: int) -> DataFrame:
    """`rows` with `group`, the number of the nearest centre of the best start; all points move the centres of all starts."""
    points = rows.select(*X)
    centres, before = _first_centres(points, groups, starts), np.inf
    for _ in range(MOST_PASSES):
        sums = _sums(points, centres)
        costs = sums[:, :, 1].sum(axis=1)
        best = centres[costs.argmin()]
        if costs.min() > before * (1 - LEAST_GAIN):
            break
        before, held = costs.min(), sums[:, :, :1] > 0
        centres = np.where(held, sums[:, :, 2:] / np.maximum(sums[:, :, :1], 1), centres)
    distance = lambda c: sum(((F.col(x) - F.lit(float(v))) ** 2 for x, v in zip(X, c)), F.lit(0.0))
    distances = F.array(*[distance(c) for c in best])
    return rows.withColumn("group", (F.array_position(distances, F.array_min(distances)) - 1).cast("int"))


def alike(rows: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """`rows` with `group_no`, 1 for the largest group; the groups have the least squared distances that were found.

    With no more kinds of answers than groups, each kind is a group.
    """
    rows = store(rows)
    kinds = rows.select(*X).distinct().limit(groups + 1).collect()
    if len(kinds) > groups:
        grouped = _nearest(rows, groups, starts)
    else:
        numbered = rows.sparkSession.createDataFrame([(*kind, i) for i, kind in enumerate(kinds)], rows.select(*X).schema.add("group", "integer"))
        grouped = rows.join(F.broadcast(numbered), X)
    grouped = store(grouped)
    sizes = {r["group"]: r["count"] for r in grouped.groupBy("group").count().collect()}
    order = F.array(*[F.lit(g) for g in sorted(sizes, key=lambda g: (-sizes[g], g))]).cast("array<int>")
    return grouped.select(*rows.columns, F.array_position(order, F.col("group")).cast("int").alias("group_no"))


def answer_groups(spark: SparkSession, base: str) -> DataFrame:
    """Put every fully rated sheet in a group, write each group's size, mean ratings and satisfied share, and return the groups."""
    out = os.path.join(output_root(spark), "answer_groups")
    grouped = store(alike(rated_sheets(read_table(spark, base, "survey_responses"))))
    means = [F.avg(x).alias(f) for x, f in zip(X, FEATURES)]
    write_table(grouped.groupBy("group_no").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("satisfied_rate"), *means), out, "profiles")
    return spark.read.parquet(write_table(grouped.select("response_id", "group_no"), out, "groups"))
