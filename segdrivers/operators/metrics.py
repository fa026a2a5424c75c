"""Scoring held-out rows and grouped model evaluation.

Every measure is derived from four counts per (segment, model) -- one grouped
aggregation over the scored test rows -- except the ROC area, which needs the
order of the margins: it is computed exactly as the Mann-Whitney statistic from
counts per distinct margin, which are summed up within ranges of margins.

Textbook definitions are the default. `swapped_report` reproduces a report
that passed (label, prediction) where (prediction, label) was expected, which
swaps precision and recall, transposes the confusion matrix and turns the ROC
area of hard predictions into the mean of the two predictive values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segdrivers.operators import prefix
from segdrivers.operators.prefix import cumulative_sums
from segdrivers.operators.fits import Fit
from segdrivers.session import store

MODELS_BROADCAST_LIMIT = 200_000


def models_frame(spark, fits: list[Fit], p: int) -> DataFrame:
    """(segment, model, intercept, c_0..c_{p-1}) of the fitted models with status 'ok'."""
    schema = T.StructType(
        [T.StructField("segment", T.StringType()), T.StructField("model", T.StringType()),
         T.StructField("intercept", T.DoubleType())]
        + [T.StructField(f"c_{j}", T.DoubleType()) for j in range(p)]
    )
    data = [
        (f.segment, f.model, float(f.intercept), *[float(c) for c in f.coefficients])
        for f in fits
        if f.status == "ok"
    ]
    return spark.createDataFrame(data, schema)


def score(rows: DataFrame, models: DataFrame, p: int, n_models: int, x_prefix: str = "x_") -> DataFrame:
    """Add model, margin = b + w.x and prediction (1.0 when margin > 0) for each model of the row's segment."""
    if n_models <= MODELS_BROADCAST_LIMIT:
        models = F.broadcast(models)
    margin = F.col("intercept") + sum(
        (F.col(f"c_{j}") * F.col(f"{x_prefix}{j}") for j in range(p)), F.lit(0.0)
    )
    joined = rows.join(models, "segment")
    keep = [c for c in rows.columns if not c.startswith(x_prefix)]
    return joined.select(
        *keep,
        "model",
        margin.alias("margin"),
        F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


#: What `count_margins` returns.
MARGINS = "segment string, model string, margin double, pos long, neg long, unseen long"


def count_margins(fits: list[Fit]):
    """A function from batches of segment, label and features to the labels at each margin of the segment's models.

    Rows without a model tell how many rows of a segment have all features (by label), and how many lack one.
    """
    models: dict[str, list] = {}
    for f in fits:
        if f.status == "ok":
            models.setdefault(f.segment, []).append((f.model, f.intercept, f.coefficients))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = [], []
            segments = batch.column(0).dictionary_encode()
            of_row = segments.indices.to_numpy()
            label, *x = (column.to_numpy(zero_copy_only=False) for column in batch.columns[1:])
            whole = ~np.isnan(x).any(axis=0)
            for k, segment in enumerate(segments.dictionary.to_pylist()):
                own = np.flatnonzero(whole & (of_row == k))
                pos = (label[own] == 1).astype(np.int64)
                names.append((segment, None, 1))
                found.append(([np.nan], [pos.sum()], [len(own) - pos.sum()], [(of_row == k).sum() - len(own)]))
                theirs = [column[own] for column in x]
                for model, intercept, coefficients in models.get(segment, []):
                    names.append((segment, model, len(own)))
                    found.append((intercept + sum(c * column for c, column in zip(coefficients, theirs)), pos, 1 - pos, np.zeros(len(own), np.int64)))
            if found:
                place = pa.array(np.repeat(np.arange(len(names)), [n for *_, n in names]))
                margin, *counts = map(np.concatenate, zip(*found))
                texts = [pa.array([name[i] for name in names], pa.string()).take(place) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*texts, pa.array(margin, from_pandas=True), *[pa.array(n, pa.int64()) for n in counts]],
                                                 names=["segment", "model", "margin", "pos", "neg", "unseen"])

    return count


def confusion_counts(counts: DataFrame, keys=("segment", "model")) -> DataFrame:
    """tp, fp, fn and tn per key, from the counts per margin; a positive margin predicts 1."""
    yes = F.col("margin") > 0

    def total(count, where):
        return F.sum(F.when(where, F.col(count)).otherwise(0))

    return counts.groupBy(*keys).agg(
        total("pos", yes).alias("tp"), total("neg", yes).alias("fp"),
        total("pos", ~yes).alias("fn"), total("neg", ~yes).alias("tn"),
    )


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def measure_columns(tp="tp", fp="fp", fn="fn", tn="tn"):
    """accuracy, precision, recall, f1 and auc_hard from the four counts (null on zero denominators)."""
    tp, fp, fn, tn = (F.col(c) for c in (tp, fp, fn, tn))
    return [
        _div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"),
        _div(tp * 2, tp * 2 + fp + fn).alias("f1"),
        ((_div(tp, tp + fn) + _div(tn, tn + fp)) / 2).alias("auc_hard"),
    ]


def swapped_report_columns(tp="tp", fp="fp", fn="fn", tn="tn"):
    """The measures as printed when label and prediction trade places."""
    tp, fp, fn, tn = (F.col(c) for c in (tp, fp, fn, tn))
    return [
        _div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _div(tp, tp + fn).alias("printed_precision"),
        _div(tp, tp + fp).alias("printed_recall"),
        _div(tp * 2, tp * 2 + fp + fn).alias("f1"),
        ((_div(tp, tp + fp) + _div(tn, tn + fn)) / 2).alias("printed_auc"),
        F.array(F.array(tn, fn), F.array(fp, tp)).alias("printed_matrix"),
    ]


def margin_counts(scored: DataFrame, keys=("segment", "model")) -> DataFrame:
    """Positive and negative test rows per distinct margin."""
    y = F.col("label").cast("double")
    return scored.groupBy(*keys, "margin").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def exact_auc(counts: DataFrame, keys=("segment", "model")) -> DataFrame:
    """ROC area from the counts per margin: chance that a random positive outscores a random negative, ties half.

    A margin may have several rows.
    """
    keys = list(keys)
    parts = max(1, -(-counts.count() // prefix.ROWS_PER_PARTITION))

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Positives, negatives and wins of each group among the rows of one range of margins."""
        frames = [batch for batch in batches if len(batch)]
        if frames:
            found = []
            for group, own in pd.concat(frames).groupby(keys, dropna=False, sort=False):
                margin = own["margin"].to_numpy()
                order = np.argsort(margin)
                margin = margin[order]
                first = np.flatnonzero(np.r_[True, margin[1:] != margin[:-1]])
                pos, neg = (np.add.reduceat(own[c].to_numpy(float)[order], first) for c in ("pos", "neg"))
                found.append((*group, margin[0], pos.sum(), neg.sum(), pos @ (neg.cumsum() - neg / 2)))
            yield pd.DataFrame(found, columns=[*keys, "least", "pos", "neg", "wins"])

    ranges = counts.select(*keys, "margin", "pos", "neg").repartitionByRange(parts, *keys, "margin").mapInPandas(
        within, ", ".join([f"`{k}` {counts.schema[k].dataType.simpleString()}" for k in keys] + ["least double, pos double, neg double, wins double"]))
    lower = Window.partitionBy(*keys).orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    pairs = ranges.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0.0))).groupBy(*keys).agg(
        F.sum(F.col("wins") + F.col("pos") * F.col("below")).alias("_wins"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return pairs.select(*keys, _div(F.col("_wins"), F.col("_p") * F.col("_n")).alias("auc"))


def roc_points(scored: DataFrame, keys=("segment", "model")) -> DataFrame:
    """One ROC point per distinct margin m: tpr, fpr of the rule margin >= m; plus (null, 0, 0)."""
    keys = list(keys)
    counts = store(margin_counts(scored, keys))
    cum = cumulative_sums(counts, keys, "margin", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    pts = cum.join(F.broadcast(totals), keys).select(
        *keys,
        F.col("margin").alias("threshold"),
        _div(F.col("cum_pos"), F.col("_p")).alias("tpr"),
        _div(F.col("cum_neg"), F.col("_n")).alias("fpr"),
    )
    origin = totals.select(
        *keys,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("tpr"),
        F.lit(0.0).alias("fpr"),
    )
    return pts.unionByName(origin)


def binned_auc(scored: DataFrame, keys=("segment", "model"), bins: int = 100_000) -> DataFrame:
    """Approximate ROC area from `bins` equal-width bins of the predicted probability.

    Rows are counted per (group, bin) with map-side partial aggregation, so
    memory is bounded by `bins` per group whatever the data size, and no sort
    of the scores is needed. Pairs within one bin count half, so the error is
    at most half the share of positive/negative pairs whose probabilities lie
    within 1/bins of each other.
    """
    keys = list(keys)
    y = F.col("label").cast("double")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    binned = (
        scored.withColumn("_bin", F.least(F.floor(prob * bins), F.lit(bins - 1)).cast("int"))
        .groupBy(*keys, "_bin")
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = binned.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return with_below.groupBy(*keys).agg(
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * 0.5)).alias("_wins"),
        (F.sum("pos") + F.sum("neg")).alias("n_test"),
    ).select(*keys, "n_test", _div(F.col("_wins"), F.col("_p").cast("double") * F.col("_n")).alias("approx_auc"))


__all__ = [
    "models_frame",
    "score",
    "confusion_counts",
    "measure_columns",
    "swapped_report_columns",
    "exact_auc",
    "roc_points",
    "binned_auc",
]
