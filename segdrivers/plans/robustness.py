"""How far the driver study can be trusted: over time, over samples of sheets, and beside the flight itself.

- `next_month_backtest` trains on what was known when a month began and tests on that month.
- `driver_confidence` fits each segment ten more times, each time without a tenth of its sheets.
- `drivers_with_flight_context` asks whether ratings still count once delay, distance and class are known.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.operators import metrics as M
from segdrivers.operators.fits import LOGISTIC, blocks_without_parts, by_segment, fit_models
from segdrivers.operators.joins import join_dimension
from segdrivers.plans import study as S
from segdrivers.plans.drivers import in_segments
from segdrivers.schema import NINE_SEGMENTS, RATING_COLUMNS
from segdrivers.session import store
from segdrivers.sources.current import current_versions, with_typed
from segdrivers.sources.tables import read_table

FEATURES = list(RATING_COLUMNS)
#: Parts of the sheets that are left out in turn, by the last digit of response_id.
GROUPS = 10
CONTEXT = ["arrival_delay_min", "distance", "is_business"]


# ---------------------------------------------------------------- over time


def backtest_rows(responses: DataFrame) -> tuple[DataFrame, list[str]]:
    """`backtest_sheets` with a row for each month."""
    rows, months = backtest_sheets(responses)
    return rows.select(F.explode("segments").alias("segment"), *[c for c in rows.columns if c != "segments"]), months


def backtest_sheets(responses: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows of a study with one segment per month, and the months.

    A month's training rows are the versions that were current at its first
    instant; its test rows are today's versions of the sheets submitted in it.
    Sheets received later never reach the training rows.
    """
    following = F.lead("received_at").over(Window.partitionBy("response_id").orderBy("received_at"))
    versions = store(
        responses.select("response_id", "submitted_at", "received_at", C.label().alias("label"), *FEATURES)
        .withColumn("replaced_at", following)
        .filter(C.all_present(["submitted_at", "received_at", *FEATURES]))
        .select(
            "response_id", "label", *FEATURES,
            F.col("replaced_at").isNull().alias("is_current"),
            C.month_number("submitted_at").alias("submitted"),
            (F.greatest(C.month_number("submitted_at"), C.month_number("received_at")) + 1).alias("known_from"),
            C.month_number("replaced_at").alias("known_to"),
        )
    )
    tested = versions.filter("is_current")
    months = sorted(r[0] for r in tested.select("submitted").distinct().collect())
    names = [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in months]
    every = F.array(*[F.lit(n) for n in names]).cast("array<string>")

    def months_before(m: Column) -> Column:
        return sum((F.when(m > F.lit(month), 1).otherwise(0) for month in months), F.lit(0))

    # The months that knew a version follow each other, so they are a slice of all months.
    first, end = months_before(F.col("known_from")), F.coalesce(F.when(F.col("known_to").isNotNull(), months_before(F.col("known_to") + 1)), F.lit(len(months)))
    held = F.slice(every, first + 1, F.greatest(end - first, F.lit(0)))
    train = versions.select("response_id", "label", F.lit(True).alias("is_train"), *FEATURES, held.alias("segments"))
    test = tested.select("response_id", "label", F.lit(False).alias("is_train"), *FEATURES, F.slice(every, months_before(F.col("submitted")) + 1, F.lit(1)).alias("segments"))
    return train.unionByName(test), names


def next_month_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Both models trained on everything known when a month began, and how well they did in that month."""
    rows, months = backtest_sheets(read_table(spark, base, "survey_responses"))
    found = S.run_study(rows, FEATURES, segments=months, dictionary_from="train").metrics
    columns = ["model", "status", "n_train", "n_test", "n_unseen", *S.METRIC_COLUMNS[5:]]
    return found.select(F.col("segment").alias("month"), *columns)


# ---------------------------------------------------------------- over samples of sheets


def spread_of_fits(fits: list[np.ndarray], k: int = S.TOP_K) -> tuple[np.ndarray | None, list[int]]:
    """Standard errors from fits that each leave out one group, and how often each slot is among the k strongest.

    There are no standard errors unless every group has its fit.
    """
    top = Counter(j for c in fits for j in np.lexsort((np.arange(len(c)), -np.abs(c)))[:k].tolist())
    errors = None
    if len(fits) == GROUPS:
        errors = np.sqrt((GROUPS - 1) / GROUPS * ((np.array(fits) - np.mean(fits, axis=0)) ** 2).sum(axis=0))
    return errors, [top[j] for j in range(len(FEATURES))]


def driver_confidence(spark: SparkSession, base: str) -> DataFrame:
    """How certain each segment's logistic ranking is: standard errors, and how often a rating stays in the top five."""
    current = store(S.current_rows(read_table(spark, base, "survey_responses")))
    result = S.run_study(in_segments(current), FEATURES, segments=list(NINE_SEGMENTS), models=(LOGISTIC,), part=F.pmod("response_id", F.lit(GROUPS)))
    fitted = {segment: fit for (segment, _), fit in result.fits.items() if fit.status == "ok"}
    left_out = blocks_without_parts(result.blocks, S.LR_REG, fitted, GROUPS)
    rows = []
    for segment, full in fitted.items():
        errors, n_top = spread_of_fits(left_out[segment])
        for j, feature in enumerate(FEATURES):
            error = None if errors is None else float(errors[j])
            rows.append((segment, j, feature, float(full.coefficients[j]), error, n_top[j]))
    return spark.createDataFrame(rows, "segment string, slot int, feature string, coefficient double, std_error double, n_top5 int")


# ---------------------------------------------------------------- beside the flight


def context_rows(responses: DataFrame, flights: DataFrame) -> DataFrame:
    """Current sheets with 14 numeric ratings, then the delay, distance and class of the flight, as x_0 to x_16."""
    ratings = [C.rating_value(f).cast("double").alias(f"x_{j}") for j, f in enumerate(FEATURES)]
    typed = with_typed(current_versions(responses)).select(
        "response_id", "flight_id", "label", C.is_train("response_id").alias("is_train"), *ratings,
        F.col("distance").alias("x_15"), (F.col("class_group") == "Business").cast("double").alias("x_16"),
    )
    delays = flights.select("flight_id", F.col("arrival_delay_min").cast("double").alias("x_14"))
    rows = join_dimension(typed, delays, "flight_id", "inner", salt_key="flight_id")
    x = [f"x_{j}" for j in range(len(FEATURES) + len(CONTEXT))]
    return rows.filter(C.all_present(x)).select(F.lit("all").alias("segment"), "response_id", "label", "is_train", *x)


def drivers_with_flight_context(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of two logistic models on the same sheets: ratings alone, and ratings with the flight's circumstances."""
    rows = by_segment(context_rows(read_table(spark, base, "survey_responses"), read_table(spark, base, "flights")))
    names = [*FEATURES, *CONTEXT]
    train, test = rows.filter("is_train"), rows.filter("NOT is_train")
    models = []
    for model, p in (("ratings", len(FEATURES)), ("ratings_and_context", len(names))):
        fit = fit_models(train, [f"x_{j}" for j in range(p)], {LOGISTIC: S.LR_REG}, ["all"])["all", LOGISTIC]
        if fit.status == "ok":
            models.append(replace(fit, model=model, coefficients=np.r_[fit.coefficients, np.zeros(len(names) - p)], std=fit.std))
    scored = M.score(test, M.models_frame(spark, models, len(names)), len(names), len(models))
    areas = M.exact_auc(store(M.margin_counts(scored))).select("model", "auc")
    n_test = test.count()
    found = [
        (m.model, j, names[j], float(m.coefficients[j]), float(m.coefficients[j] * m.std[j]), m.n_train, n_test)
        for m in models for j in range(len(m.std))
    ]
    schema = "model string, slot int, feature string, coefficient double, std_coefficient double, n_train long, n_test long"
    return spark.createDataFrame(found, schema).join(F.broadcast(areas), "model", "left")
