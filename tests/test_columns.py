import hashlib

from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.operators.segments import tag_nine
from segdrivers.sources.current import with_typed


def test_label_class_distance_and_segments(spark):
    # Made-up sheets covering exact/inexact outcomes, null keys and odd distances.
    rows = [
        (1, "Satisfied", "Business", "3000"),
        (2, "satisfied", "Economy Plus", "3001"),
        (3, None, None, "900"),
        (4, "Satisfied", "Business", None),
        (5, "Neutral or Dissatisfied", "Economy", "3000.5"),
        (6, "Satisfied", "Economy", "abc"),
        (7, " Satisfied", "Business ", " 812 "),
        (8, "Satisfied", "First", "1,234"),
    ]
    df = spark.createDataFrame(rows, "response_id long, satisfaction string, travel_class string, flight_distance string")
    typed = with_typed(df)
    got = {r["response_id"]: r for r in typed.collect()}
    assert [got[i]["label"] for i in range(1, 9)] == [1, 0, 0, 1, 0, 1, 0, 1]
    assert got[3]["class_group"] is None
    assert got[7]["class_group"] == "Economy" and got[8]["class_group"] == "Economy"
    assert got[1]["band"] == "short" and got[5]["band"] == "long"
    assert got[6]["distance"] is None and got[8]["distance"] is None
    assert got[7]["distance"] == 812.0
    segs = {}
    for r in tag_nine(typed).collect():
        segs.setdefault(r["response_id"], set()).add(r["segment"])
    assert segs[1] == {"all", "business", "short", "short_business"}
    assert segs[2] == {"all", "economy", "long", "long_economy"}
    assert segs[3] == {"all", "short"}
    assert segs[4] == {"all", "business"}
    assert segs[5] == {"all", "economy", "long", "long_economy"}
    assert segs[6] == {"all", "economy"}


def test_rating_values(spark):
    texts = ["4", " 4", "4.0", "6", "N/A", "", None, "0", "5.5", "-0"]
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    got = [r[0] for r in df.select(C.rating_value("r")).collect()]
    assert got == [4, 4, 4, None, None, None, None, 0, None, 0]


def test_hash_split_matches_md5_rule(spark):
    ids = list(range(1, 2001)) + [900000008062, 10**15 + 7]
    df = spark.createDataFrame([(i,) for i in ids], "response_id long")
    got = {r[0]: r[1] for r in df.select("response_id", C.is_train("response_id")).collect()}
    for i in ids:
        want = hashlib.md5(f"10:{i}".encode()).hexdigest()[:8] < "b3333333"
        assert got[i] == want
    share = sum(got.values()) / len(got)
    assert 0.66 < share < 0.74
    # Independent of partitioning.
    again = {r[0]: r[1] for r in df.repartition(7).select("response_id", C.is_train("response_id")).collect()}
    assert again == got


def test_sample_rule(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "response_id")
    got = df.filter(C.in_sample("response_id")).count()
    want = sum(hashlib.md5(f"sample:{i}".encode()).hexdigest()[:8] < "1999999a" for i in range(1, 5001))
    assert got == want
    assert F  # functions module importable alongside


def test_months_are_utc_in_any_session_time_zone(spark):
    from pyspark.sql import functions as F

    from segdrivers.functions.columns import month_start

    before = spark.conf.get("spark.sql.session.timeZone")
    moments = spark.createDataFrame([(1772323199,), (1772323200,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [str(r[0]) for r in moments.select(month_start("t")).collect()] == ["2026-02-01", "2026-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
