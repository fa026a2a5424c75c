"""A logistic regression and a linear SVM for each of many segments.

Segments of up to LOCAL_ROWS training rows are fitted whole in one task each,
all of them in one Spark job. Larger ones are fitted together by a few passes
over their distributed rows (`joint_fits`), starting from a fit of some of them.
Of each segment, only counts, spreads, sums and coefficients reach the driver.

Both minimise the mean loss plus (reg / 2) * sum_j (w_j * s_j)^2, with s_j the
sample standard deviation of feature j. The intercept bears no penalty, and a
constant feature gets the coefficient 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segdrivers.operators import joint_fits, local_fits
from segdrivers.session import store

LOGISTIC = "logistic"
SVM = "svm"

#: Training rows of a segment that one task fits: 15 numbers a row, and some 20 more while it works.
LOCAL_ROWS = 200_000
#: Rows of a large segment, about, whose fit is the start for all of its rows.
START_ROWS = 50_000


@dataclass
class Fit:
    """A fitted model of one segment (or the reason there is none)."""

    segment: str
    model: str
    status: str  # 'ok', 'empty' or 'single_class'
    n_train: int = 0
    n_positive: int = 0
    coefficients: np.ndarray | None = None
    intercept: float | None = None
    std: np.ndarray | None = None


def by_segment(rows: DataFrame) -> DataFrame:
    """`rows` stored with one folder per segment.

    Folders are named by a hash, as segment names can be any text. Large
    segments are written by several tasks.
    """
    return store(rows.withColumn("segment_part", F.md5("segment")), partition_by="segment_part")


def _fit_locally(blocks: DataFrame, regs: dict[str, float]) -> dict:
    """(coefficients, intercept) by (segment, kind), each segment in one task."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        whole = np.concatenate([joint_fits.unpack(*b) for b in zip(rows["n"], rows["width"], rows["codes"], rows["numbers"])]).astype(float)
        x, sign = whole[:, 1:], 2.0 * whole[:, 0] - 1
        found, spread = [], x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
        varies = spread > 1e-12
        if abs(sign.sum()) < len(sign):
            z = (x[:, varies] - x[:, varies].mean(axis=0)) / spread[varies]
            for kind, reg in regs.items():
                fitted = local_fits.logistic(z, sign, reg) if kind == LOGISTIC else local_fits.hinge(z, sign, reg)[0]
                weights = np.zeros(x.shape[1])
                weights[varies] = fitted[:-1] / spread[varies]
                found.append((rows["segment"].iloc[0], kind, weights.tolist(), float(fitted[-1] - weights @ x.mean(axis=0))))
        return pd.DataFrame(found, columns=["segment", "model", "weights", "intercept"])

    fitted = blocks.groupBy("segment").applyInPandas(fit, "segment string, model string, weights array<double>, intercept double")
    return {(r.segment, r.model): (np.array(r.weights), r.intercept) for r in fitted.collect()}


@dataclass
class Size:
    """Rows, positive labels, and means and spreads of the features of a segment."""

    n: int
    n_pos: int
    mean: np.ndarray
    std: np.ndarray


def _sizes(blocks: DataFrame) -> dict[str, Size]:
    parts: dict[str, list] = {}
    for (segment, _), found in joint_fits.sizes(blocks).items():
        parts.setdefault(segment, []).append(found)
    whole = {segment: joint_fits.merged(found) for segment, found in parts.items()}
    return {s: Size(n, n_pos, mean, np.sqrt(squares / max(n - 1, 1))) for s, (n, n_pos, mean, squares) in whole.items()}


def _fit_jointly(blocks: DataFrame, regs: dict[str, float], large: dict[str, Size]) -> dict:
    """(coefficients, intercept) by (segment, kind) of the segments `large`, over all their rows."""
    starts = _fit_locally(joint_fits.some_rows(blocks, {s: START_ROWS / size.n for s, size in large.items()}), regs)
    models, names = {}, []
    for segment, size in large.items():
        varies, width = size.std > 1e-12, len(size.mean)
        spread = np.where(varies, size.std, 1.0)
        for kind, reg in regs.items():
            coefficients, intercept = starts.get((segment, kind), (np.zeros(width), 0.0))
            weights = np.r_[coefficients * varies * spread, intercept + coefficients @ size.mean]
            kink = joint_fits.WIDE if kind == SVM else 0.0
            models[len(names)] = joint_fits.Model(segment, kink, size.n, size.mean, spread, np.r_[np.full(width, reg), 0.0], weights)
            names.append((segment, kind, varies, spread, size.mean))
    found = {}
    for key, weights in joint_fits.fit(blocks, models).items():
        segment, kind, varies, spread, mean = names[key]
        coefficients = np.where(varies, weights[:-1] / spread, 0.0)
        found[segment, kind] = coefficients, float(weights[-1] - coefficients @ mean)
    return found


def fit_models(
    train: DataFrame, features: list[str], regs: dict[str, float], segments: list[str],
) -> dict[tuple[str, str], Fit]:
    """A model of each kind in `regs` (kind -> penalty) for each of `segments`, by (segment, kind).

    `train` holds `segment`, `label` (0 or 1) and the features as numbers
    without nulls. A segment without rows is 'empty'; one whose labels all
    agree is 'single_class'. Neither has a model.
    """
    return fit_blocks(joint_fits.blocks(train, features), regs, segments)


def fit_blocks(blocks: DataFrame, regs: dict[str, float], segments: list[str]) -> dict[tuple[str, str], Fit]:
    """`fit_models` over rows that are stored as blocks already."""
    found = _sizes(blocks)
    mixed = {s: r for s, r in found.items() if s in set(segments) and 0 < r.n_pos < r.n}
    large = {s: r for s, r in mixed.items() if r.n > LOCAL_ROWS}
    fitted = _fit_jointly(blocks, regs, large) if large else {}
    if len(large) < len(mixed):
        whole = [s for s, r in found.items() if r.n > LOCAL_ROWS]
        fitted |= _fit_locally(blocks.filter(~F.col("segment").isin(whole)) if whole else blocks, regs)

    def fit(segment: str, kind: str) -> Fit:
        size = found.get(segment)
        if size is None:
            return Fit(segment, kind, "empty")
        n, n_pos = size.n, size.n_pos
        if n_pos in (0, n):
            return Fit(segment, kind, "single_class", n, n_pos)
        return Fit(segment, kind, "ok", n, n_pos, *fitted[segment, kind], size.std)

    return {(s, kind): fit(s, kind) for kind in sorted(regs, reverse=True) for s in segments}


def fits_without_parts(train: DataFrame, features: list[str], reg: float, fits: dict[str, Fit], part: Column, parts: int) -> dict[str, list[np.ndarray]]:
    """Coefficients of each segment's logistic model when the rows of one `part` (0 to parts - 1) are left out in turn.

    `fits` has the models over all rows, from which the others start. Parts
    without which no rows or one label remain have no fit.
    """
    return blocks_without_parts(joint_fits.blocks(train, features, part), reg, fits, parts)


def blocks_without_parts(rows: DataFrame, reg: float, fits: dict[str, Fit], parts: int) -> dict[str, list[np.ndarray]]:
    """`fits_without_parts` over rows that are stored as blocks of each part already."""
    of_part = joint_fits.sizes(rows)
    models, firsts = {}, {}
    for segment, fit in fits.items():
        own = {g: found for (s, g), found in of_part.items() if s == segment}
        mean, varies = joint_fits.merged(list(own.values()))[2], fit.std > 1e-12
        spread = np.where(varies, fit.std, 1.0)
        weights = np.r_[fit.coefficients * spread, fit.intercept + fit.coefficients @ mean]
        for g in range(parts):
            left = [found for of, found in own.items() if of != g]
            n, positive, _, squares = joint_fits.merged(left) if left else (0, 0, mean, mean)
            firsts[len(firsts)] = joint_fits.Model(segment, 0.0, 1, mean, spread, np.zeros(len(weights)), weights, g, True)
            if not 0 < positive < n:
                continue
            std = np.sqrt(squares / (n - 1))
            # a rating that is constant in these rows is held at 0
            penalty = np.r_[[reg * (std[j] / spread[j]) ** 2 if std[j] > 1e-6 else 1.0 for j in range(len(std))], 0.0]
            models[len(firsts) - 1] = joint_fits.Model(segment, 0.0, n, mean, spread, penalty, weights, g)
    # all start from the same weights, so one pass over each part gives the sums without it
    of_rows = joint_fits.sums(rows, firsts) if models else {}
    totals: dict[str, np.ndarray] = {}
    for key, found in of_rows.items():
        totals[firsts[key].segment] = totals.get(firsts[key].segment, 0.0) + found
    start = {key: totals[model.segment] - of_rows[key] for key, model in models.items()}
    out: dict[str, list[np.ndarray]] = {segment: [] for segment in fits}
    for key, weights in (joint_fits.fit(rows, models, start) if models else {}).items():
        out[models[key].segment].append(weights[:-1] / models[key].spread)
    return out
