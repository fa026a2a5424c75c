"""Chosen questions and fair shares, worked out again with numpy."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from segdrivers.operators import local_fits
from segdrivers.plans import drivers, questionnaire as Q
from segdrivers.sources.tables import read_table


@pytest.fixture(scope="module")
def sheets(spark, tiny):
    return Q.rated_sheets(read_table(spark, tiny, "survey_responses")).toPandas()


def test_questions_are_added_by_their_objective(spark, tiny, sheets):
    found = sorted(Q.shorter_questionnaire(spark, tiny).collect())
    assert [r.n_questions for r in found] == list(range(1, 15)) and {r.added_feature for r in found} == set(Q.FEATURES)
    train = sheets[sheets["is_train"]]
    assert {(r.n_train, r.n_test) for r in found} == {(len(train), len(sheets) - len(train))}
    x, sign = train[Q.X].to_numpy(), 2.0 * train["label"].to_numpy() - 1
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)

    def least(slots):
        w = local_fits.logistic(z[:, slots], sign, 1e-5)
        return np.logaddexp(0, -sign * (z[:, slots] @ w[:-1] + w[-1])).mean() + 1e-5 / 2 * w[:-1] @ w[:-1]

    chosen = []
    for row in found:
        others = [least([*chosen, j]) for j in range(14) if j not in chosen]
        chosen.append(Q.FEATURES.index(row.added_feature))
        assert row.objective == pytest.approx(least(chosen), abs=1e-8) == pytest.approx(min(others), abs=1e-8)
    whole = drivers.drivers_ordinal_encoding(spark, tiny).filter("segment = 'all' AND model = 'logistic'").first()
    assert found[-1].auc == pytest.approx(whole.auc, abs=1e-6)


def test_no_questions_without_two_outcomes(spark, tiny):
    rows = Q.rated_sheets(read_table(spark, tiny, "survey_responses"))
    assert Q.add_questions(rows.filter("label = 1")).isEmpty() and Q.add_questions(rows.filter("false")).isEmpty()


def test_shares_are_means_over_all_orders():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 5)) + rng.normal(size=(50, 1))
    x[:, 3], x[:, 4] = x[:, 0], 2.0  # one feature twice, and one that never varies
    y = x[:, 0] + x[:, 1] + rng.normal(size=50)

    def r2(slots):
        fitted = np.c_[x[:, slots], np.ones(50)]
        return 1 - ((y - fitted @ np.linalg.lstsq(fitted, y)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()

    orders = list(permutations(range(5)))
    expected = [np.mean([r2(list(o[: o.index(j) + 1])) - r2(list(o[: o.index(j)])) for o in orders]) for j in range(5)]
    z = np.c_[x[:, :4] - x[:, :4].mean(axis=0), np.zeros(50), y - y.mean()]
    z /= np.maximum(np.sqrt((z**2).sum(axis=0)), 1e-300)
    shares = Q.fair_shares(Q.explained((z.T @ z)[:-1, :-1], (z.T @ z)[:-1, -1]))
    assert shares == pytest.approx(expected, abs=1e-9)
    assert shares[0] == pytest.approx(shares[3]) and shares[4] == pytest.approx(0, abs=1e-12)


def test_shares_of_each_segment_sum_to_what_is_explained(spark, tiny, sheets):
    found = Q.driver_shares(spark, tiny).toPandas()
    assert len(found) == 9 * 14 and found["r2_share"].min() > -1e-9
    for _, rows in found.groupby("segment"):
        assert rows["r2_share"].sum() == pytest.approx(rows["r2"].iloc[0])
    x, y = np.c_[sheets[Q.X].to_numpy(), np.ones(len(sheets))], sheets["label"].to_numpy(float)
    left = y - x @ np.linalg.lstsq(x, y)[0]
    whole = found[found["segment"] == "all"].iloc[0]
    assert (whole["n_rows"], whole["r2"]) == (len(sheets), pytest.approx(1 - left @ left / (len(y) * y.var())))
    rows = Q.rated_sheets(read_table(spark, tiny, "survey_responses")).withColumn("segments", F.array(F.lit("one")))
    assert Q.shares_of_segments(rows.filter("label = 0")).isEmpty() and Q.shares_of_segments(rows.filter("false")).isEmpty()
