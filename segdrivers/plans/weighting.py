"""Weights that let the answered sheets stand for all passengers, and satisfaction rates with and without them.

A sheet's weight is a product of three factors, one each for customer type,
loyalty tier and home country. The factors are found by raking: each feature in
turn is scaled to the number of passengers with each value, until all agree.
Only counts per combination of values reach the driver; their number depends on
how many types, tiers and countries there are, not on passengers or sheets.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.plans.drivers import output_root, write_table
from segdrivers.plans.profiles import current_profiles
from segdrivers.session import store
from segdrivers.sources.current import current_versions, with_typed
from segdrivers.sources.tables import read_table

FEATURES = ["customer_type", "loyalty_tier", "country"]
#: The profile that passengers without one of their own share; it stands for nobody.
GUEST = 1000
WEIGHTS = "customer_type string, loyalty_tier string, country string, weight double"


def people(passengers: DataFrame, airports: DataFrame) -> DataFrame:
    """Each passenger's current type, tier and home country; null is a value like any other."""
    countries = airports.select(F.col("airport_code").alias("home_airport"), "country")
    current = current_profiles(passengers.filter(F.col("passenger_id") != GUEST))
    return current.join(F.broadcast(countries), "home_airport", "left").select("passenger_id", *FEATURES)


def rake(sheets: dict[tuple, int], population: dict[tuple, int], rounds: int = 10_000) -> dict[tuple, float]:
    """A weight for each combination of values among the sheets, so that their sums match the population for every value.

    Combinations of the population with a value that no sheet has are left out.
    If no such weights exist, the result is where the last round ended.
    """
    cells = list(sheets)
    values = [sorted({c[f] for c in cells}, key=repr) for f in range(len(FEATURES))]
    place = [{v: i for i, v in enumerate(found)} for found in values]
    aims = [np.zeros(len(found)) for found in values]
    for cell, n in population.items():
        if all(v in where for v, where in zip(cell, place)):
            for f, v in enumerate(cell):
                aims[f][place[f][v]] += n
    at = [np.array([place[f][c[f]] for c in cells], dtype=int) for f in range(len(FEATURES))]
    n = np.array([sheets[c] for c in cells], dtype=float)
    weights = np.ones(len(cells))
    for _ in range(rounds):
        furthest = 0.0
        for slots, aim in zip(at, aims):
            factor = aim / np.bincount(slots, n * weights, minlength=len(aim))
            weights = weights * factor[slots]
            furthest = max(furthest, np.abs(factor - 1).max(initial=0.0))
        if furthest < 1e-10:
            break
    return dict(zip(cells, weights.tolist()))


def weigh(responses: DataFrame, passengers: DataFrame, airports: DataFrame) -> DataFrame:
    """Current sheets of known passengers with `weight`, beside their label, class group and band."""
    everyone = store(people(passengers, airports))
    known = with_typed(current_versions(responses)).filter(F.col("passenger_id") != GUEST)
    sheets = store(known.join(everyone, "passenger_id").select("response_id", "label", "class_group", "band", *FEATURES))
    counts = lambda rows: {tuple(r)[:-1]: r["count"] for r in rows.groupBy(*FEATURES).count().collect()}
    found = [(*cell, weight) for cell, weight in rake(counts(sheets), counts(everyone)).items()]
    weights = responses.sparkSession.createDataFrame(found, WEIGHTS)
    same = reduce(lambda a, b: a & b, [sheets[f].eqNullSafe(weights[f]) for f in FEATURES])
    return sheets.join(F.broadcast(weights), same).select("response_id", "label", "class_group", "band", "weight")


def rates(weighted: DataFrame) -> DataFrame:
    """Plain and weighted satisfied rate of each segment."""
    rows = weighted.select("label", "weight", F.explode(C.nine_segments()).alias("segment"))
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("satisfied_rate"),
        (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("weighted_rate"),
    )


def survey_weights(spark: SparkSession, base: str) -> DataFrame:
    """Weigh all sheets of known passengers, write weights and rates as tables, and return the weights."""
    out = os.path.join(output_root(spark), "survey_weights")
    weighted = store(weigh(*[read_table(spark, base, t) for t in ("survey_responses", "passengers", "airports")]))
    write_table(rates(weighted), out, "rates")
    return spark.read.parquet(write_table(weighted.select("response_id", "weight"), out, "weights"))
