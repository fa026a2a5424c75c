"""The chance that each sheet's passenger was satisfied, from a model that knows more than the study's.

Services don't matter alike to everybody. So each rating has a weight of its own
in each of the four cells of class and distance, and the flight's delay counts
too. Unlike the study, this also predicts sheets with missing ratings.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.operators import metrics as M
from segdrivers.operators.fits import LOGISTIC, by_segment, fit_models
from segdrivers.operators.joins import join_dimension
from segdrivers.plans.drivers import output_root, write_table
from segdrivers.plans.questionnaire import FEATURES, X
from segdrivers.plans.study import LR_REG
from segdrivers.session import store
from segdrivers.sources.current import current_versions, with_typed
from segdrivers.sources.tables import read_table

#: Stands for a rating that is missing or unreadable; how many there are is a feature too.
NEUTRAL = 3.0
#: Later arrivals count as this many minutes late.
LATEST = 120
PENALTY = 1e-4


def circumstances(responses: DataFrame, flights: DataFrame) -> DataFrame:
    """Current sheets with their ratings x_0 to x_13 (null if unreadable) and `features`, whatever is missing."""
    ratings = [C.rating_value(f).cast("double").alias(x) for f, x in zip(FEATURES, X)]
    half = lambda known: F.coalesce(known.cast("double"), F.lit(0.5))
    sheets = with_typed(current_versions(responses)).select(
        "response_id", "flight_id", "label", C.is_train("response_id").alias("is_train"), *ratings,
        half(F.col("class_group") == "Business").alias("business"), half(F.col("band") == "short").alias("short"),
    )
    delays = flights.select("flight_id", F.col("arrival_delay_min").cast("double").alias("delay"))
    rows = join_dimension(sheets, delays, "flight_id", "left", salt_key="flight_id")
    business, short = F.col("business"), F.col("short")
    cells = {"business_short": business * short, "business_long": business * (1 - short),
             "economy_short": (1 - business) * short, "economy_long": (1 - business) * (1 - short)}
    late = F.least(F.greatest(F.coalesce("delay", F.lit(0.0)), F.lit(0.0)), F.lit(float(LATEST))) / LATEST
    missing = sum((F.col(x).isNull().cast("double") for x in X), F.lit(0.0))
    inputs = {"missing": missing}
    for cell, share in cells.items():
        inputs |= {cell: share, f"late_{cell}": late * share} | {f"{x}_{cell}": F.coalesce(x, F.lit(NEUTRAL)) * share for x in X}
    vector = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return vector.transform(rows.withColumns(inputs)).select("response_id", "label", "is_train", *X, "features")


def compare(predicted: DataFrame) -> DataFrame:
    """Log loss and ROC area of this model and of the study's linear one, on test sheets with all ratings."""
    rated = by_segment(predicted.filter(C.all_present(X)).withColumn("segment", F.lit("all")))
    linear = fit_models(rated.filter("is_train"), X, {LOGISTIC: LR_REG}, ["all"])
    test = rated.filter("NOT is_train")
    theirs = M.score(test.drop("probability"), M.models_frame(rated.sparkSession, list(linear.values()), len(X)), len(X), 1)
    ours = test.select("segment", "label", F.lit("with_circumstances").alias("model"), F.ln(F.col("probability") / (1 - F.col("probability"))).alias("margin"))
    margins = store(M.margin_counts(theirs.select("segment", "label", "model", "margin").unionByName(ours, allowMissingColumns=True)))
    loss = F.col("pos") * F.log1p(F.exp(-F.col("margin"))) + F.col("neg") * F.log1p(F.exp("margin"))
    n = F.sum(F.col("pos") + F.col("neg"))
    losses = margins.groupBy("segment", "model").agg(n.alias("n_test"), (F.sum(loss) / n).alias("log_loss"))
    return losses.join(M.exact_auc(margins), ["segment", "model"]).select("model", "n_test", "log_loss", "auc")


def predict(rows: DataFrame, out: str) -> DataFrame:
    """`rows` with `probability`, learned from its training rows; the model is saved under `out`.

    Without both outcomes among them there is no model, and every probability is null.
    """
    train = rows.filter("is_train")
    if train.select("label").distinct().count() < 2:
        return rows.withColumn("probability", F.lit(None).cast("double"))
    model = LogisticRegression(regParam=PENALTY, maxIter=200).fit(train.select("label", "features"))
    model.write().overwrite().save(os.path.join(out, "model"))
    certain = 1e-9  # no sheet is
    probability = F.least(F.greatest(vector_to_array("chances")[1], F.lit(certain)), F.lit(1 - certain))
    return model.setProbabilityCol("chances").transform(rows).select(*rows.columns, probability.alias("probability"))


def predict_satisfaction(spark: SparkSession, base: str) -> DataFrame:
    """Predict every current sheet; write the model, how it compares with the study's, and the probabilities, which are returned."""
    out = os.path.join(output_root(spark), "predict_satisfaction")
    rows = store(circumstances(read_table(spark, base, "survey_responses"), read_table(spark, base, "flights")))
    predicted = store(predict(rows, out).drop("features"))
    if not predicted.filter("probability IS NOT NULL").isEmpty():
        write_table(compare(predicted), out, "quality")
    return spark.read.parquet(write_table(predicted.select("response_id", "probability"), out, "probabilities"))
