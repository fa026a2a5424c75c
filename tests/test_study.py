"""The nine-segment study on the smallest tables: laws that tie its outputs together."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from segdrivers.plans import drivers
from segdrivers.plans import study as S
from segdrivers.schema import NINE_SEGMENTS, RATING_COLUMNS
from segdrivers.sources.tables import read_table


@pytest.fixture(scope="module")
def result(spark, tiny):
    return drivers._study(spark, tiny)


def test_metrics_laws(spark, tiny, result):
    m = {(r["segment"], r["model"]): r for r in S.metrics_table(result).collect()}
    assert len(m) == 18
    sizes = {r["segment"]: r for r in drivers.segment_sizes(spark, tiny).collect()}
    for (seg, model), r in m.items():
        assert r["n_train"] == sizes[seg]["n_train"]
        if r["status"] == "ok":
            assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
            assert len(r["top_features"]) == 5
            assert 0.0 <= r["auc"] <= 1.0
        else:
            assert r["accuracy"] is None and r["auc"] is None


def test_logistic_matches_mllib_on_all(result):
    enc = result.encoded.filter((F.col("segment") == "all") & F.col("is_train"))
    x = [f"x_{j}" for j in range(14)]
    model = LogisticRegression(regParam=1e-5, tol=1e-12, maxIter=500).fit(
        VectorAssembler(inputCols=x, outputCol="features").transform(enc)
    )
    fit = result.fits[("all", "logistic")]
    assert np.allclose(fit.coefficients, model.coefficients.toArray(), rtol=1e-3, atol=1e-4)


def test_confusion_long_form_matches_metrics(spark, tiny, result):
    cm = drivers.confusion_matrix_by_segment(spark, tiny)
    per = {}
    for r in cm.collect():
        per.setdefault((r["segment"], r["model"]), 0)
        per[(r["segment"], r["model"])] += r["n"]
    m = {(r["segment"], r["model"]): r["n_test"] for r in S.metrics_table(result).collect() if r["status"] == "ok"}
    assert per == m
    assert set(s for s, _ in per) <= set(NINE_SEGMENTS)


def test_training_rows_are_kept_as_few_matrices(spark, tiny, result):
    sizes = {r["segment"]: r["n_train"] for r in drivers.segment_sizes(spark, tiny).collect()}
    stored = result.blocks.groupBy("segment").agg(F.sum("n").alias("n"), F.count("n").alias("blocks")).collect()
    assert {r["segment"]: r["n"] for r in stored} == {s: n for s, n in sizes.items() if n}
    assert sum(r["blocks"] for r in stored) < sum(sizes.values()) / 10


def test_sheets_are_read_once(spark, tiny):
    current = S.current_rows(read_table(spark, tiny, "survey_responses"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = drivers.in_segments(current.mapInArrow(counted, current.schema))
    assert len(S.metrics_table(S.run_study(rows, segments=list(NINE_SEGMENTS))).collect()) == 18
    assert read.value == current.count()


def test_studies_of_different_ratings_share_stored_sheets(spark, tiny):
    current = S.current_rows(read_table(spark, tiny, "survey_responses")).withColumn("segments", F.array(F.lit("all"), F.lit("few")))
    sheets, few = S.keep(current), list(RATING_COLUMNS[3:6])
    alone = S.run_study(current.withColumn("segments", F.array(F.lit("few"))), few, segments=["few"])
    shared = S.run_study(current, few, segments=["few"], sheets=sheets, slots={"few": [3, 4, 5]})
    assert sorted(shared.dictionary.collect()) == sorted(alone.dictionary.collect())
    for key, fit in alone.fits.items():
        assert fit.status == "ok" and shared.fits[key].n_train == fit.n_train
        assert abs(shared.fits[key].coefficients - fit.coefficients).max() < 1e-5
    assert shared.train.count() == alone.fits["few", "logistic"].n_train
    assert shared._train is None and shared._test is None  # nothing was stored for a single pass
