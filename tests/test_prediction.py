"""Predicted satisfaction of all sheets."""

import os

import pytest
from pyspark.sql import functions as F

from segdrivers.plans import landing, prediction as P
from segdrivers.sources.tables import read_table


@pytest.mark.parametrize("folder, gain", [("sf0.01", 0.02), ("odd", None)])
def test_predictions_beat_the_linear_model(spark, data_dir, folder, gain):
    base = os.path.join(data_dir, folder)
    found = P.predict_satisfaction(spark, base)
    assert found.filter("probability > 0 AND probability < 1").count() == found.count() == landing.dedupe_responses(spark, base).count()
    if gain:
        quality = spark.read.parquet(f"{spark.conf.get('segdrivers.output.dir')}/predict_satisfaction/quality").collect()
        loss, area = ({r.model: r[c] for r in quality} for c in ("log_loss", "auc"))
        assert loss["with_circumstances"] < (1 - gain) * loss["logistic"] and area["with_circumstances"] > area["logistic"]


def test_outcomes_of_test_sheets_have_no_influence(spark, tiny, scratch_dir):
    rows = P.circumstances(read_table(spark, tiny, "survey_responses"), read_table(spark, tiny, "flights"))
    other = rows.withColumn("label", F.when(F.col("is_train"), F.col("label")).otherwise(1 - F.col("label")))
    a, b = ({r.response_id: r.probability for r in P.predict(r, f"{scratch_dir}/{n}").collect()} for n, r in enumerate((rows, other)))
    assert a == pytest.approx(b, abs=1e-6)
    one = P.predict(rows.filter("label = 1"), scratch_dir)
    assert one.filter("probability IS NOT NULL").isEmpty() and not one.isEmpty()
