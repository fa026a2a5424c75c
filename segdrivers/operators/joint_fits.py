"""The models of many large segments at once, by Newton steps over rows that stay distributed.

One pass over the rows gives loss, slope and curvature of every model that is
still on its way; only these sums reach the driver. A step that leads up is
halved. The hinge loss has a kink at margin 1, which is rounded over a range to
either side, first a wide and then a narrow one: over many rows the latter moves
the minimum by far less than its tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segdrivers.session import small_batches, store

WIDE, NARROW = 0.1, 0.01
#: A model is done when its next step promises less than this.
GAIN = 1e-10
#: Over few rows the rounded hinge stays rough: its steps end when so many passes in a row have not gained GAIN_LEFT.
PATIENCE = 6
GAIN_LEFT = 1e-6
#: Passes after which the best weights so far are taken.
MOST_PASSES = 60
#: Rows of a stored block, about, and rows that a task holds at most before it writes smaller blocks.
BLOCK_ROWS, KEPT_ROWS = 4_000, 500_000
BLOCK = "segment string, part int, n int, width int, codes binary, numbers binary"


@dataclass
class Model:
    """A model on its way: weights on standardised features, the intercept last.

    `kink` is how far the hinge loss is rounded, 0 for a logistic model.
    With `part`, the rows of that part are left out, or with `only` all others.
    """

    segment: str
    kink: float
    n: int
    mean: np.ndarray
    spread: np.ndarray
    penalty: np.ndarray
    weights: np.ndarray
    part: int | None = None
    only: bool = False


def _losses(rows: np.ndarray, weights: np.ndarray, kink: float) -> np.ndarray:
    """Summed loss, unrounded loss, slope and curvature over the columns of `rows`, which are multiplied by their labels' signs."""
    margin = weights @ rows
    if kink:
        short = 1 - margin
        miss = np.clip((short + kink) / (2 * kink), 0, 1)
        near = rows[:, np.abs(short) < kink]
        curve = near @ near.T / (2 * kink)
        plain, loss = np.maximum(short, 0).sum(), np.where(short > kink, short, kink * miss**2).sum()
    else:
        small = np.exp(-np.abs(margin))
        miss = np.where(margin > 0, small, 1) / (1 + small)
        curve = (rows * (miss * (1 - miss))) @ rows.T
        plain = loss = (np.log1p(small) + np.maximum(-margin, 0)).sum()
    return np.r_[loss, plain, -(rows @ miss), curve.ravel()]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows of (segment, part, label, features); rows that lack a feature are left out."""
    kept: dict[tuple, list] = {}

    def packed(key: tuple) -> pa.RecordBatch:
        x = np.concatenate(kept.pop(key))
        with np.errstate(invalid="ignore"):
            small = x.astype(np.uint8)
        values = (*key, *x.shape, *((small.tobytes(), None) if (small == x).all() else (None, x.tobytes())))
        types = (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=["segment", "part", "n", "width", "codes", "numbers"])

    for batch in batches:
        batch = batch.drop_null() if any(column.null_count for column in batch.columns) else batch
        if not batch.num_rows:
            continue
        segments = batch.column(0).dictionary_encode()
        parts, *x = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, batch.num_columns))
        x, names = np.column_stack(x).astype(float), segments.dictionary.to_pylist()
        pair = segments.indices.to_numpy().astype(np.int64) * (int(parts.max()) + 2) + parts
        order = np.argsort(pair, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
            key = names[segments.indices[own[0]].as_py()], int(parts[own[0]])
            kept.setdefault(key, []).append(x[own])
            if sum(map(len, kept[key])) >= BLOCK_ROWS:
                yield packed(key)
        if sum(len(x) for own in kept.values() for x in own) > KEPT_ROWS:
            for key in list(kept):
                yield packed(key)
    for key in list(kept):
        yield packed(key)


def blocks(train: DataFrame, features: list[str], part: Column | None = None) -> DataFrame:
    """The rows of `train` stored as matrices of one segment and part each, which every pass reads without unpacking rows.

    A matrix has the labels and then the features. `codes` has a byte for each number if
    all are whole and small, as those of ratings are, else `numbers` has 8 bytes.
    """
    return store(train.select("segment", part_of(part), "label", *features).mapInArrow(pack, BLOCK))


def part_of(part: Column | None) -> Column:
    return F.coalesce(F.lit(0) if part is None else part, F.lit(-1)).cast("int").alias("part")


def unpack(n: int, width: int, codes: bytes | None, numbers: bytes | None) -> np.ndarray:
    return (np.frombuffer(numbers) if codes is None else np.frombuffer(codes, np.uint8)).reshape(n, width)


def merged(found: list[tuple]) -> tuple:
    """Rows, positive labels, means and summed squared deviations of several sets of rows together."""
    n, positive, mean, squares = map(np.array, zip(*found))
    share = n[:, None] / max(n.sum(), 1)
    whole = (share * mean).sum(axis=0)
    return int(n.sum()), int(positive.sum()), whole, squares.sum(axis=0) + (n[:, None] * (mean - whole) ** 2).sum(axis=0)


def sizes(rows: DataFrame) -> dict[tuple, tuple]:
    """What `merged` gives, by (segment, part)."""
    schema = "segment string, part int, n long, positive long, mean array<double>, squares array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for segment, part, *block in zip(*(column.to_pylist() for column in batch.columns)):
                x = unpack(*block)
                mean = x[:, 1:].mean(axis=0)
                found.append((segment, part, len(x), int(x[:, 0].sum()), mean.tolist(), ((x[:, 1:] - mean) ** 2).sum(axis=0).tolist()))
            if found:
                types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["segment", "part", "n", "positive", "mean", "squares"])

    def add(own: pd.DataFrame) -> pd.DataFrame:
        n, positive, mean, squares = merged(list(zip(own["n"], own["positive"], own["mean"], own["squares"])))
        return pd.DataFrame([(own["segment"].iloc[0], own["part"].iloc[0], n, positive, mean, squares)], columns=own.columns)

    found = small_batches(rows, records=10_000).mapInArrow(measure, schema).groupBy("segment", "part").applyInPandas(add, schema)
    return {(r["segment"], r["part"]): (r["n"], r["positive"], np.array(r["mean"]), np.array(r["squares"])) for r in found.collect()}


def some_rows(rows: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Blocks with about this share of the rows of each segment in `shares`, drawn evenly."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(7)
        for batch in batches:
            for segment, part, *block in zip(*(column.to_pylist() for column in batch.columns)):
                x = unpack(*block)
                x = x[random.random(len(x)) < shares[segment]].astype(float)
                if len(x):
                    columns = [pa.array([segment] * len(x), pa.string()), pa.array(np.full(len(x), part, np.int32)), *map(pa.array, x.T)]
                    yield from pack(iter([pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])]))

    return small_batches(rows.filter(F.col("segment").isin(list(shares))), records=10_000).mapInArrow(draw, BLOCK)


def _standardised(x: np.ndarray, model: Model) -> np.ndarray:
    """The features of a block and a 1, a row each, multiplied by the signs of the labels; long rows are the fastest to work on."""
    z = np.ones(x.shape[::-1])
    z[:-1] = x.T[1:]
    z[:-1] -= model.mean[:, None]
    z[:-1] *= 1 / model.spread[:, None]
    z *= 2.0 * x[:, 0] - 1
    return z


def sums(rows: DataFrame, models: dict[int, Model]) -> dict[int, np.ndarray]:
    """The sums of `_losses` for each model, in one pass over the `blocks` of the rows."""
    of_segment: dict[str, list] = {}
    for key, model in models.items():
        of_segment.setdefault(model.segment, []).append((key, model))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, part, *block in zip(*(column.to_pylist() for column in batch.columns)):
                own = [(key, m) for key, m in of_segment[segment] if m.part is None or (m.part == part) == m.only]
                if not own:
                    continue
                z = _standardised(unpack(*block), own[0][1])
                for key, model in own:
                    found[key] = found.get(key, 0.0) + _losses(z, model.weights, model.kink)
        for key, values in found.items():
            yield pa.RecordBatch.from_pydict({"model": pa.array([key] * len(values), pa.int32()),
                                              "place": pa.array(range(len(values)), pa.int32()), "value": pa.array(values)})

    rows = small_batches(rows.filter(F.col("segment").isin(list(of_segment))), records=10_000)
    added = rows.mapInArrow(add, "model int, place int, value double")
    out = {key: np.zeros(2 + len(m.weights) + len(m.weights) ** 2) for key, m in models.items()}
    for row in added.groupBy("model", "place").agg(F.sum("value").alias("value")).collect():
        out[row["model"]][row["place"]] = row["value"]
    return out


def fit(rows: DataFrame, models: dict[int, Model], first: dict[int, np.ndarray] | None = None) -> dict[int, np.ndarray]:
    """Weights at the minimum of each model over `blocks`; `first` has the sums at their starts if the caller knows them.

    All models of a segment have the same `mean` and `spread`.
    """
    tried, last, best, done, idle = dict(models), {}, {}, {}, dict.fromkeys(models, 0)
    for _ in range(MOST_PASSES):
        for key, found in (first or sums(rows, tried)).items():
            model = tried[key]
            weights, k = model.weights, len(model.weights)
            penalty = model.penalty @ weights**2 / 2
            value, plain = found[0] / model.n + penalty, found[1] / model.n + penalty
            idle[key] = 0 if key not in best or plain < best[key][0] - GAIN_LEFT else idle[key] + 1
            if key not in best or plain < best[key][0]:
                best[key] = plain, weights
            if model.kink and idle[key] == PATIENCE:
                done[key] = best[key][1]
                continue
            if key in last and value > last[key][0] + 1e-13:
                tried[key] = replace(model, weights=(weights + last[key][1]) / 2)
                if np.abs(weights - last[key][1]).max() < 1e-7:
                    done[key] = best[key][1]
                continue
            slope = found[2 : k + 2] / model.n + model.penalty * weights
            # few rows may lie near the kink: the hinge's curvature gets a floor
            curve = found[k + 2 :].reshape(k, k) / model.n + np.diag(model.penalty + (1e-4 if model.kink else 1e-12))
            step = np.linalg.solve(curve, slope)
            last[key], tried[key] = (value, weights), replace(model, weights=weights - step)
            if model.kink > NARROW and slope @ step / 2 < 1e-6:
                tried[key], idle[key] = replace(tried[key], kink=NARROW), 0
                del last[key]
            elif slope @ step / 2 < GAIN:
                done[key] = best[key][1] if model.kink else weights - step
        first, tried = None, {key: model for key, model in tried.items() if key not in done}
        if not tried:
            break
    return {key: done.get(key, best[key][1]) for key in models}
