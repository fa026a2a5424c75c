"""The study of all sheets, worked out again with pandas and a plain model fit."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from segdrivers.plans import drivers, robustness
from segdrivers.schema import RATING_COLUMNS

RATINGS = list(RATING_COLUMNS)


@pytest.fixture(scope="module")
def sheets(tiny):
    rows = pd.read_parquet(f"{tiny}/survey_responses.parquet").sort_values("received_at").drop_duplicates("response_id", keep="last")
    rows["label"] = (rows["satisfaction"] == "Satisfied").astype(int)
    rows["is_train"] = [hashlib.md5(f"10:{i}".encode()).hexdigest()[:8] < "b3333333" for i in rows["response_id"]]
    return rows


def codes(rows, features):
    """Rank of each text by how often it occurs, ties by text, in the order of the features."""
    out = {}
    for f in features:
        n = rows[f].value_counts()
        ranked = sorted(n.index, key=lambda v: (-n[v], v))
        out[f] = rows[f].map({v: float(i) for i, v in enumerate(ranked)})
    return pd.DataFrame(out)


def plain_fit(spark, x, label):
    data = spark.createDataFrame([(int(y), Vectors.dense(row)) for y, row in zip(label, x.to_numpy())], ["label", "features"])
    return LogisticRegression(regParam=1e-5, tol=1e-12, maxIter=500).fit(data.coalesce(2))


def area(score, label):
    wins = score[label == 1][:, None] - score[label == 0][None, :]
    return ((wins > 0) + 0.5 * (wins == 0)).mean()


@pytest.fixture(scope="module")
def whole(spark, sheets):
    usable = sheets.dropna(subset=RATINGS)
    x = codes(usable, RATINGS)
    model = plain_fit(spark, x[usable["is_train"]], usable["label"][usable["is_train"]])
    return usable, x, model


def test_feature_vectors_hold_every_rating_in_its_slot(spark, tiny, whole):
    usable, x, _ = whole
    found = {r.response_id: (r.label, r.is_train, r.features) for r in drivers.encoded_feature_vectors(spark, tiny).collect()}
    assert found == {i: (y, t, row.tolist()) for i, y, t, row in zip(usable["response_id"], usable["label"], usable["is_train"], x.to_numpy())}


def test_scored_pairs_are_those_of_a_plain_fit(spark, tiny, whole):
    usable, x, model = whole
    held_out = ~usable["is_train"]
    margin = x[held_out] @ model.coefficients.toArray() + model.intercept
    expected = dict(zip(usable["response_id"][held_out], margin))
    labels = dict(zip(usable["response_id"], usable["label"]))
    rows = drivers.scored_test_pairs(spark, tiny).collect()
    assert {r.response_id for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        assert r.label == labels[r.response_id] and r.margin == pytest.approx(expected[r.response_id], abs=5e-3)
        assert r.prediction == float(r.margin > 0)


def test_refit_on_the_five_strongest_ratings(spark, tiny, sheets, whole):
    weights = np.abs(whole[2].coefficients.toArray())
    top = [RATINGS[j] for j in np.lexsort((np.arange(14), -weights))[:5]]
    usable = sheets.dropna(subset=top)
    x, train = codes(usable, top), usable["is_train"]
    model = plain_fit(spark, x[train], usable["label"][train])
    margin, label = (x[~train] @ model.coefficients.toArray() + model.intercept).to_numpy(), usable["label"][~train].to_numpy()
    found = {r.model: r for r in drivers.drivers_refit_top5(spark, tiny).collect()}["logistic"]
    assert (found.segment, found.features, found.n_train, found.n_test) == ("all_top5", top, train.sum(), (~train).sum())
    assert found.accuracy == pytest.approx(((margin > 0) == label).mean(), abs=0.005)
    assert found.auc == pytest.approx(area(margin, label), abs=1e-3)
    narrowed = {r.response_id: r for r in drivers.narrow_to_top_features(spark, tiny).collect()}
    assert len(narrowed) == len(sheets)
    for row in sheets.sample(50, random_state=1).itertuples():
        r = narrowed[row.response_id]
        assert r.top_features == top and [r[f"feature_{k + 1}"] for k in range(5)] == [getattr(row, f) for f in top]


def test_standard_errors_come_from_fits_without_a_tenth(spark, tiny, whole):
    usable, x, model = whole
    train, last_digit = usable["is_train"], usable["response_id"] % 10
    fits = np.array([
        plain_fit(spark, x[train & (last_digit != g)], usable["label"][train & (last_digit != g)]).coefficients.toArray() for g in range(10)])
    rows = robustness.driver_confidence(spark, tiny).collect()
    own = sorted((r for r in rows if r.segment == "all"), key=lambda r: r.slot)
    assert [r.feature for r in own] == RATINGS
    assert np.allclose([r.coefficient for r in own], model.coefficients.toArray(), rtol=1e-3, atol=1e-4)
    assert np.allclose([r.std_error for r in own], np.sqrt(0.9 * ((fits - fits.mean(axis=0)) ** 2).sum(axis=0)), rtol=0.02)
    assert all(sum(r.n_top5 for r in rows if r.segment == s) == 50 for s in {r.segment for r in rows})


def test_no_standard_error_without_all_fits():
    errors, n_top = robustness.spread_of_fits([np.arange(14.0), -np.arange(14.0)])
    assert errors is None and n_top == [0] * 9 + [2] * 5


def test_ratings_beside_the_flight(spark, tiny, sheets):
    number = lambda s: pd.to_numeric(s.where(s.str.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", na=False)), errors="coerce")
    x = pd.DataFrame({f: number(sheets[f]) for f in RATINGS})
    x = x.where((x >= 0) & (x <= 5) & (x == x.round()))
    delays = pd.read_parquet(f"{tiny}/flights.parquet").set_index("flight_id")["arrival_delay_min"]
    x["arrival_delay_min"], x["distance"] = sheets["flight_id"].map(delays), number(sheets["flight_distance"])
    x["is_business"] = (sheets["travel_class"] == "Business").astype(float).where(sheets["travel_class"].notna())
    x = x.dropna().astype(float)
    label, train = sheets["label"][x.index], sheets["is_train"][x.index]
    found = robustness.drivers_with_flight_context(spark, tiny).collect()
    for name, p in (("ratings", 14), ("ratings_and_context", 17)):
        own = sorted((r for r in found if r.model == name), key=lambda r: r.slot)
        some = x.iloc[:, :p]
        model = plain_fit(spark, some[train], label[train])
        assert [r.feature for r in own] == list(some.columns)
        assert np.allclose([r.std_coefficient for r in own], model.coefficients.toArray() * some[train].std().to_numpy(), atol=1e-3)
        assert {(r.n_train, r.n_test) for r in own} == {(train.sum(), (~train).sum())}
        margin = (some[~train] @ model.coefficients.toArray() + model.intercept).to_numpy()
        assert own[0].auc == pytest.approx(area(margin, label[~train].to_numpy()), abs=1e-3)
