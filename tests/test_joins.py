import datetime as dt

from segdrivers.operators.joins import as_of_join, hot_keys, salted_join
from segdrivers.plans.profiles import profile_history


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # Made-up facts: key 1000 holds most rows, as a shared guest profile would.
    facts = [(i, 1000 if i % 3 else i % 7, i * 1.0) for i in range(600)]
    fact = spark.createDataFrame(facts, "response_id long, k long, v double")
    dim = spark.createDataFrame([(1000, "guest"), (0, "a"), (3, "b")], "k long, name string")
    assert hot_keys(fact, "k", 0.1) == [1000]
    salted = salted_join(fact, dim, "k", "response_id", "left", hot_share=0.1, salts=8)
    plain = fact.join(dim, "k", "left")
    cols = ["response_id", "k", "v", "name"]
    assert sorted(salted.select(*cols).collect()) == sorted(plain.select(*cols).collect())


def test_as_of_join_picks_version_valid_at_event(spark):
    t = dt.datetime
    # Made-up profile versions with a repeated row.
    versions = [
        (1, t(2025, 1, 1), "n", "first-time", "blue", 1980, "AAA"),
        (1, t(2026, 3, 1), "n", "returning", "gold", 1980, "AAA"),
        (1, t(2026, 3, 1), "n", "returning", "gold", 1980, "AAA"),
        (2, t(2026, 6, 1), "m", None, None, None, None),
    ]
    passengers = spark.createDataFrame(
        versions, "passenger_id long, updated_at timestamp, display_name string, customer_type string, "
        "loyalty_tier string, birth_year int, home_airport string")
    hist = profile_history(passengers)
    assert hist.count() == 3
    assert hist.filter("is_current").count() == 2
    events = spark.createDataFrame(
        [(10, 1, t(2026, 2, 1)), (11, 1, t(2026, 3, 1)), (12, 2, t(2026, 1, 1)), (13, None, t(2026, 1, 1))],
        "response_id long, passenger_id long, submitted_at timestamp")
    got = {r["response_id"]: r["loyalty_tier"] for r in as_of_join(events, hist, "passenger_id", "submitted_at").collect()}
    assert got == {10: "blue", 11: "gold", 12: None, 13: None}


def test_null_keys_are_spread_and_match_nothing(spark):
    from segdrivers.operators.joins import salted_join

    fact = spark.range(1000).selectExpr("id as response_id", "if(id % 3 = 0, null, id % 5) as k")
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(4)], "k long, name string")
    plain = fact.join(dim, "k", "left").select("response_id", "name")
    found = salted_join(fact, dim, "k", "response_id").select("response_id", "name")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
