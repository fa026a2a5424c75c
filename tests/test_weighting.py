"""Weighted sheets stand for all passengers; small counts are made up for the tests."""

import os

import pandas as pd
import pytest

from segdrivers.plans import weighting as W


def test_weights_match_the_population_for_every_value():
    sheets = {("new", "gold", "FR"): 5, ("new", None, "FR"): 2, ("old", "gold", None): 1, ("old", None, "FR"): 4, ("new", "gold", None): 3}
    population = {("new", "gold", "FR"): 40, ("old", None, "FR"): 25, ("old", "gold", None): 30, ("new", None, None): 5, ("new", "gold", "DE"): 99}
    weights = W.rake(sheets, population)
    for f, value, n in ((0, "new", 45), (0, "old", 55), (1, "gold", 70), (1, None, 30), (2, "FR", 65), (2, None, 35)):
        assert sum(weights[c] * sheets[c] for c in sheets if c[f] == value) == pytest.approx(n)  # Germany has no sheet
    # a product of factors: gold to no tier is the same ratio for new and old passengers of one country
    assert all(w > 0 for w in weights.values())
    assert W.rake({}, population) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sheets_of_known_passengers_are_weighed(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    found = W.survey_weights(spark, base).toPandas()
    read = lambda t: pd.read_parquet(f"{base}/{t}.parquet")
    last = lambda t, key, time: read(t).sort_values(time).drop_duplicates(key, keep="last")
    people = last("passengers", "passenger_id", "updated_at").query("passenger_id != 1000")
    people = people.merge(read("airports")[["airport_code", "country"]], how="left", left_on="home_airport", right_on="airport_code")
    people[W.FEATURES] = people[W.FEATURES].astype(object).where(people[W.FEATURES].notna(), "none")
    sheets = last("survey_responses", "response_id", "received_at").merge(people, on="passenger_id")
    assert sorted(found["response_id"]) == sorted(sheets["response_id"])
    kept = people[people[W.FEATURES].isin({f: set(sheets[f]) for f in W.FEATURES}).all(axis=1)]
    sheets = sheets.merge(found, on="response_id")
    for f in W.FEATURES:
        assert sheets.groupby(f)["weight"].sum().to_dict() == pytest.approx(kept.groupby(f).size().to_dict(), rel=1e-6)
    rates = spark.read.parquet(f"{spark.conf.get('segdrivers.output.dir')}/survey_weights/rates").toPandas().set_index("segment")
    satisfied = sheets["satisfaction"] == "Satisfied"
    assert rates.loc["all", "satisfied_rate"] == pytest.approx(satisfied.mean())
    assert rates.loc["all", "weighted_rate"] == pytest.approx(sheets["weight"][satisfied].sum() / len(kept))
