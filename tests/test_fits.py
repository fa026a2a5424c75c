import numpy as np
import pytest
from pyspark.sql import functions as F

from segdrivers.operators import fits, local_fits
from segdrivers.operators.fits import LOGISTIC, SVM, by_segment, fit_models
from segdrivers.plans import drivers

REGS = {LOGISTIC: 1e-5, SVM: 1e-4}


def _objective(kind, theta, X, y, spread):
    m = theta[0] + X @ theta[1:]
    loss = np.logaddexp(0, m) - y * m if kind == LOGISTIC else np.maximum(0, 1 - (2 * y - 1) * m)
    return loss.mean() + REGS[kind] / 2 * np.sum((theta[1:] * spread) ** 2)


@pytest.mark.parametrize("local_rows", [0, 10_000])
@pytest.mark.parametrize("kind", [LOGISTIC, SVM])
def test_no_better_model_nearby(spark, monkeypatch, kind, local_rows):
    monkeypatch.setattr(fits, "LOCAL_ROWS", local_rows)
    rnd = np.random.default_rng(1)
    X = rnd.integers(0, 6, size=(1500, 3)).astype(float)
    X[:, 2] = 2.0  # a constant feature
    y = (0.6 * X[:, 0] - 0.4 * X[:, 1] - 0.5 + rnd.normal(0, 1, 1500) > 0).astype(int)
    rows = spark.createDataFrame(
        [("a/b c", int(t), *map(float, x)) for t, x in zip(y, X)], "segment string, label int, x_0 double, x_1 double, x_2 double")
    fit = fit_models(by_segment(rows), ["x_0", "x_1", "x_2"], {kind: REGS[kind]}, ["a/b c"])[("a/b c", kind)]
    assert fit.n_train == 1500 and fit.coefficients[2] == 0
    spread = X.std(axis=0, ddof=1)
    theta = np.array([fit.intercept, *fit.coefficients])
    reached = _objective(kind, theta, X, y, spread)
    # the objective is convex, so a minimum among many near and far points is one everywhere
    for scale in (1e-3, 1e-2, 1e-1, 1):
        for step in rnd.normal(0, scale, size=(500, 4)):
            step[3] = 0
            assert _objective(kind, theta + step, X, y, spread) > reached - 1e-5


def test_segments_without_a_model(spark):
    rows = [("one", 1, 1.0), ("one", 1, 2.0), ("zero", 0, 1.0), ("", 0, 1.0), ("", 1, 2.0), ("", 0, 1.5)]
    stored = by_segment(spark.createDataFrame(rows, "segment string, label int, x_0 double"))
    fits = fit_models(stored, ["x_0"], REGS, ["one", "zero", "", "gone"])
    assert {s: {fits[s, kind].status for kind in REGS} for s in ("one", "zero", "", "gone")} == {
        "one": {"single_class"}, "zero": {"single_class"}, "": {"ok"}, "gone": {"empty"}}


def _least_hinge(z, sign, pull):
    """A value that no model's objective lies below, from one multiplier per row (weak duality)."""
    pull = np.clip(pull, 0, 1 / len(z))
    up, down = pull[sign > 0].sum(), pull[sign < 0].sum()
    pull = pull * np.where(sign > 0, min(1, down / up), min(1, up / down))  # both labels pull alike
    return pull.sum() - np.sum(((pull * sign) @ z) ** 2) / (2 * REGS[SVM])


def test_svm_of_every_segment_is_at_its_minimum(spark, tiny):
    result = drivers._study(spark, tiny)
    x = [f"x_{j}" for j in range(14)]
    rows = result.encoded.filter("is_train").select("segment", "label", *x).toPandas()
    reported = {r["segment"]: r["objective"] for r in drivers.svm_objective_by_segment(spark, tiny).collect()}
    assert rows["segment"].nunique() == 9
    for segment, own in rows.groupby("segment"):
        X, y = own[x].to_numpy(float), own["label"].to_numpy()
        fit, spread = result.fits[segment, SVM], X.std(axis=0, ddof=1)
        reached = _objective(SVM, np.array([fit.intercept, *fit.coefficients]), X, y, spread)
        varies = spread > 0
        z = (X[:, varies] - X[:, varies].mean(axis=0)) / spread[varies]
        least = _least_hinge(z, 2.0 * y - 1, local_fits.hinge(z, 2.0 * y - 1, REGS[SVM])[1])
        assert least - 1e-9 <= reached <= least + 1e-7
        assert reported[segment] == pytest.approx(reached, abs=1e-9)


def test_svm_objective_beats_the_constant_model(spark, tiny):
    found = drivers.svm_objective_by_segment(spark, tiny).collect()
    assert len(found) == 9
    assert all(0 < r["objective"] <= r["constant_objective"] + 1e-4 for r in found)


def test_a_point_more_for_every_service(spark, tiny):
    found = drivers.improvement_impact(spark, tiny).collect()
    assert len(found) == 9 * 14
    for segment in {r["segment"] for r in found}:
        rows = [r for r in found if r["segment"] == segment]
        assert len({(r["n_rows"], r["mean_probability"]) for r in rows}) == 1
        assert all(0 < r["n_raised"] <= r["n_rows"] for r in rows)


def test_large_segments_share_a_few_passes(spark, data_dir, monkeypatch):
    encoded = drivers._study(spark, f"{data_dir}/sf0.01", models=(LOGISTIC,)).encoded.filter("is_train")
    x, segments = [f"x_{j}" for j in range(14)], ["all", "business", "economy", "short"]
    exact = fit_models(encoded, x, REGS, segments)
    monkeypatch.setattr(fits, "LOCAL_ROWS", 0)
    monkeypatch.setattr(fits, "START_ROWS", 2000)
    spark.sparkContext.setJobGroup("joint fits", "fits of large segments")
    found = fit_models(encoded, x, REGS, segments)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("joint fits"))
    spark.sparkContext.setJobGroup("other", "")
    assert 0 < jobs < 60  # all eight models take their steps together
    rows = encoded.select("segment", "label", *x).toPandas()
    for segment, own in rows[rows["segment"].isin(segments)].groupby("segment"):
        X, y = own[x].to_numpy(float), own["label"].to_numpy()
        for kind in REGS:
            one, other = found[segment, kind], exact[segment, kind]
            values = [_objective(kind, np.array([f.intercept, *f.coefficients]), X, y, other.std) for f in (one, other)]
            assert values[0] == pytest.approx(values[1], abs=1e-4 if kind == SVM else 1e-9)
        assert found[segment, LOGISTIC].coefficients == pytest.approx(exact[segment, LOGISTIC].coefficients, rel=1e-3, abs=1e-4)


def test_fits_without_a_part_are_those_of_the_other_rows(spark):
    rnd = np.random.default_rng(3)
    X = rnd.integers(0, 6, size=(900, 3)).astype(float)
    part = np.arange(900) % 3
    X[part != 2, 2] = 1.0  # constant once part 2 is left out
    y = (X[:, 0] - X[:, 1] + X[:, 2] / 4 + rnd.normal(0, 2, 900) > 0).astype(int)
    rows = [("s", int(t), int(g), *map(float, v)) for t, g, v in zip(y, part, X)] + [("t", int(i % 3 == 0), i % 3, float(i), 1.0, 1.0) for i in range(30)]
    train = by_segment(spark.createDataFrame(rows, "segment string, label int, part int, x_0 double, x_1 double, x_2 double"))
    names = ["x_0", "x_1", "x_2"]
    whole = {s: f for (s, _), f in fit_models(train, names, {LOGISTIC: 1e-5}, ["s", "t"]).items()}
    found = fits.fits_without_parts(train, names, 1e-5, whole, F.col("part"), 3)
    assert len(found["t"]) == 2  # without part 0 one label remains
    for g in range(3):
        expected = fit_models(train.filter(F.col("part") != g), names, {LOGISTIC: 1e-5}, ["s"])["s", LOGISTIC].coefficients
        assert found["s"][g] == pytest.approx(expected, abs=1e-5)
