"""Which questions matter when ratings rise and fall together: a short questionnaire, and fair shares of what is explained.

Ratings enter as numbers from 0 to 5, over the sheets that give a number for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.operators import metrics as M
from segdrivers.operators.fits import Fit
from segdrivers.plans import study as S
from segdrivers.schema import RATING_COLUMNS
from segdrivers.session import store
from segdrivers.sources.tables import read_table

FEATURES = list(RATING_COLUMNS)
X = [f"x_{j}" for j in range(len(FEATURES))]


def rated_sheets(responses: DataFrame, *extra: str) -> DataFrame:
    """Current sheets with all ratings as numbers x_0 to x_13; sheets that lack one are left out."""
    ratings = [C.rating_value(f).cast("double").alias(x) for f, x in zip(FEATURES, X)]
    return S.current_rows(responses).select("response_id", "label", "is_train", *extra, *ratings).filter(C.all_present(X))


# ---------------------------------------------------------------- a shorter questionnaire

QUESTIONNAIRE = "n_questions int, added_feature string, objective double, auc double, n_train long, n_test long"


def _loss_sums(train: DataFrame, mean: np.ndarray, spread: np.ndarray, models: dict[int, tuple[list[int], np.ndarray]]) -> dict:
    """Summed logistic loss, gradient and curvature of several models, in one pass over the rows.

    A model is the slots it uses and its weights on the standardised ratings, the intercept last.
    """

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = dict.fromkeys(models, 0.0)
        for batch in batches:
            z = (batch[X].to_numpy() - mean) / spread
            signed = np.c_[z, np.ones(len(z))] * (2.0 * batch["label"].to_numpy() - 1)[:, None]
            for key, (slots, weights) in models.items():
                rows = signed[:, [*slots, -1]]
                margin = rows @ weights
                small = np.exp(-np.abs(margin))
                miss = np.where(margin > 0, small, 1) / (1 + small)
                curve = rows.T @ (rows * (miss * (1 - miss))[:, None])
                loss = (np.log1p(small) + np.maximum(-margin, 0)).sum()
                sums[key] = sums[key] + np.r_[loss, -(miss @ rows), curve.ravel()]
        for key, values in sums.items():
            if np.ndim(values):
                yield pd.DataFrame({"model": key, "place": np.arange(len(values)), "value": values})

    found = train.select("label", *X).mapInPandas(part, "model int, place int, value double")
    out = {key: np.zeros(1 + len(w) + len(w) ** 2) for key, (_, w) in models.items()}
    for row in found.groupBy("model", "place").agg(F.sum("value").alias("value")).collect():
        out[row["model"]][row["place"]] = row["value"]
    return out


def _sums_at_start(train: DataFrame, mean: np.ndarray, spread: np.ndarray, chosen: list[int], weights: np.ndarray) -> dict:
    """The sums of `chosen` with each other question at weight 0: one model of all questions holds them all."""
    width = len(X) + 1
    whole = np.zeros(width)
    whole[[*chosen, -1]] = weights
    sums = _loss_sums(train, mean, spread, {0: (list(range(len(X))), whole)})[0]
    slope, curve, out = sums[1 : width + 1], sums[width + 1 :].reshape(width, width), {}
    for j in set(range(len(X))) - set(chosen):
        own = [*chosen, j, width - 1]
        out[j] = np.r_[sums[0], slope[own], curve[np.ix_(own, own)].ravel()]
    return out


def _fit_together(train: DataFrame, n: int, mean: np.ndarray, spread: np.ndarray, starts: dict, reg: float, first: dict) -> dict:
    """(objective, weights) at the minimum of each model, by Newton steps that all models take in the same pass.

    `first` has the sums at their starts. A step that leads up is halved.
    """
    tried, kept, done = dict(starts), {}, {}
    while tried:
        found, first = first or _loss_sums(train, mean, spread, tried), {}
        for key, sums in found.items():
            slots, weights = tried[key]
            k = len(weights)
            penalty = np.r_[np.full(k - 1, reg), 0.0]
            value = sums[0] / n + penalty @ weights**2 / 2
            if key in kept and value > kept[key][0] + 1e-13:
                tried[key] = slots, (weights + kept[key][1]) / 2
                continue
            slope = sums[1 : k + 1] / n + penalty * weights
            step = np.linalg.solve(sums[k + 1 :].reshape(k, k) / n + np.diag(penalty + 1e-12), slope)
            kept[key], gain = (value, weights), slope @ step / 2
            tried[key] = slots, weights - step
            if gain < 1e-10:
                done[key] = value - gain, tried.pop(key)[1]
    return done


def add_questions(rows: DataFrame, reg: float = S.LR_REG) -> DataFrame:
    """Add the question that lowers the logistic objective most, until all are in; one row for each number of questions."""
    spark = rows.sparkSession
    rows = store(rows.withColumn("segment", F.lit("all")))
    train, test = rows.filter("is_train"), rows.filter("NOT is_train")
    stats = train.agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive"),
        F.array(*[F.avg(x) for x in X]).alias("mean"), F.array(*[F.coalesce(F.stddev_samp(x), F.lit(0.0)) for x in X]).alias("spread"),
    ).first()
    n, positive = stats["n"], stats["positive"] or 0
    if positive in (0, n):
        return spark.createDataFrame([], QUESTIONNAIRE)
    mean, spread = np.array(stats["mean"]), np.array(stats["spread"])
    constant = spread < 1e-12
    spread[constant] = 1.0  # such a rating is 0 everywhere once its mean is taken away
    chosen, weights, objectives, fits = [], np.array([np.log(positive / (n - positive))]), [], []
    while len(chosen) < len(X):
        starts = {j: ([*chosen, j], np.insert(weights, -1, 0.0) if chosen else np.r_[0.0, weights]) for j in range(len(X)) if j not in chosen}
        fitted = _fit_together(train, n, mean, spread, starts, reg, _sums_at_start(train, mean, spread, chosen, weights))
        best = min(fitted, key=lambda j: (fitted[j][0], j))
        objective, weights = fitted[best]
        chosen.append(best)
        objectives.append(float(objective))
        coefficients = np.zeros(len(X))
        coefficients[chosen] = np.where(constant[chosen], 0.0, weights[:-1] / spread[chosen])
        fits.append(Fit("all", str(len(chosen)), "ok", n, positive, coefficients, float(weights[-1] - coefficients @ mean)))
    scored = M.score(test, M.models_frame(spark, fits, len(X)), len(X), len(fits))
    areas = {r["model"]: r["auc"] for r in M.exact_auc(store(M.margin_counts(scored))).collect()}
    n_test = test.count()
    found = [(i + 1, FEATURES[j], objectives[i], areas.get(str(i + 1)), n, n_test) for i, j in enumerate(chosen)]
    return spark.createDataFrame(found, QUESTIONNAIRE)


def shorter_questionnaire(spark: SparkSession, base: str) -> DataFrame:
    """How well the best 1, 2, ... 14 questions predict satisfaction, each chosen beside those before it."""
    return add_questions(rated_sheets(read_table(spark, base, "survey_responses")))


# ---------------------------------------------------------------- fair shares


def explained(correlation: np.ndarray, with_label: np.ndarray) -> np.ndarray:
    """R2 of the best linear fit on every set of features; a set is the sum of 2^slot over its features.

    Features that say the same, or nothing, add nothing: the inverse leaves such directions out.
    """
    p = len(with_label)
    out = np.zeros(1 << p)
    for size in range(1, p + 1):
        sets = np.array(list(combinations(range(p), size)))
        inverse = np.linalg.pinv(correlation[sets[:, :, None], sets[:, None, :]], rcond=1e-10, hermitian=True)
        r = with_label[sets]
        out[(1 << sets).sum(axis=1)] = np.einsum("si,sij,sj->s", r, inverse, r)
    return out


def fair_shares(r2: np.ndarray) -> np.ndarray:
    """Each feature's mean rise in R2 over all orders in which features can join."""
    p = len(r2).bit_length() - 1
    sets = np.arange(1 << p)
    size = np.array([s.bit_count() for s in range(1 << p)])
    weight = np.array([1 / (p * comb(p - 1, k)) if k < p else 0.0 for k in range(p + 1)])
    before = [sets[sets >> j & 1 == 0] for j in range(p)]
    return np.array([(weight[size[b]] * (r2[b | 1 << j] - r2[b])).sum() for j, b in enumerate(before)])


def shares_of_segments(rows: DataFrame) -> DataFrame:
    """Shares of the explained variance of `label` per segment; the rows are read once, for sums of products.

    `rows` has `segments`, an array of names, beside the label and the ratings.
    """
    names = [*X, "label"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    # sums per combination of segments come first, so that no row is copied for each of its segments
    products = F.array(*[F.col(n).cast("long") for n in names], *[(F.col(names[i]) * F.col(names[j])).cast("long") for i, j in pairs])
    width = len(names) + len(pairs)
    cells = rows.select("segments", products.alias("v")).groupBy("segments").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("v")[i]).alias(f"s_{i}") for i in range(width)])
    sums = (
        cells.select(F.explode("segments").alias("segment"), "n", F.posexplode(F.array(*[f"s_{i}" for i in range(width)])).alias("place", "v"))
        .groupBy("segment", "place").agg(F.sum("v").alias("value"), F.sum("n").alias("n"))
    )

    def shares(found: pd.DataFrame) -> pd.DataFrame:
        n = int(found["n"].iloc[0])
        values = [int(v) for v in found.sort_values("place")["value"]]  # whole numbers of any size: nothing is rounded
        first, spread = values[: len(names)], np.zeros((len(names), len(names)))
        for (i, j), product in zip(pairs, values[len(names) :]):
            spread[i, j] = spread[j, i] = (n * product - first[i] * first[j]) / n**2
        deviation = np.sqrt(np.diag(spread))
        if deviation[-1] == 0:
            return pd.DataFrame([], columns=["segment", "feature", "n_rows", "r2_share", "r2"])
        deviation[deviation == 0] = 1.0
        correlation = spread / np.outer(deviation, deviation)
        r2 = explained(correlation[:-1, :-1], correlation[:-1, -1])
        return pd.DataFrame({"segment": found["segment"].iloc[0], "feature": FEATURES, "n_rows": n, "r2_share": fair_shares(r2), "r2": r2[-1]})

    return sums.groupBy("segment").applyInPandas(shares, "segment string, feature string, n_rows long, r2_share double, r2 double")


def driver_shares(spark: SparkSession, base: str) -> DataFrame:
    """The explained part of satisfaction, split fairly among the ratings of each segment."""
    rows = rated_sheets(read_table(spark, base, "survey_responses"), "class_group", "band")
    return shares_of_segments(rows.withColumn("segments", C.nine_segments()))
