"""The refreshed survey tables together hold each sheet once; sheets and amendments are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from segdrivers.plans import refresh
from segdrivers.schema import RATING_COLUMNS, RAW_RESPONSE_COLUMNS, RESPONSE_AMENDMENTS, SURVEY_RESPONSES
from segdrivers.sources.tables import read_table


def _sheet(rid, day=1, **changed):
    row = dict.fromkeys(RAW_RESPONSE_COLUMNS) | dict.fromkeys(RATING_COLUMNS, "4")
    row |= {"response_id": rid, "received_at": dt.datetime(2026, 5, day), "satisfaction": "Satisfied", "travel_class": "Economy Plus",
            "flight_distance": " 812", "channel": "web"} | changed
    return tuple(row[c] for c in RAW_RESPONSE_COLUMNS)


def _tables(spark, out):
    return {t: spark.read.parquet(f"{out}/{t}").collect() for t in ("published", "quarantined", "withdrawn")}


def test_amendments_rescue_spoil_and_withdraw(spark, scratch_dir):
    sheets = [_sheet(1), _sheet(1, 2, wifi="0"), _sheet(2, wifi="N/A"), _sheet(3), _sheet(4), _sheet(5, satisfaction=None, leg_room="6")]
    change = lambda n, rid, action, column=None, value=None: (n, rid, dt.datetime(2026, 6, n), action, column, value)
    amendments = [change(1, 2, "update", "wifi", "5"), change(2, 3, "update", "travel_class", "First"), change(3, 4, "withdraw"), change(4, 99, "withdraw")]
    responses = spark.createDataFrame(sheets, SURVEY_RESPONSES)
    refresh.refresh(responses, spark.createDataFrame(amendments, RESPONSE_AMENDMENTS), scratch_dir)
    found = _tables(spark, scratch_dir)
    assert {(r.response_id, r.wifi, r.label, r.class_group, r.distance, r.n_amendments) for r in found["published"]} == {
        (1, 0, 1, "Economy", 812.0, 0), (2, 5, 1, "Economy", 812.0, 1)}
    assert {r.response_id: r.reasons for r in found["quarantined"]} == {3: ["class_unknown"], 5: ["label_unknown", "rating_invalid"]}
    assert [r.response_id for r in found["withdrawn"]] == [4]
    # one more withdrawal, then a second run
    refresh.refresh(responses, spark.createDataFrame([*amendments, change(5, 1, "withdraw")], RESPONSE_AMENDMENTS), scratch_dir)
    found = _tables(spark, scratch_dir)
    assert [r.response_id for r in found["published"]] == [2] and {r.response_id for r in found["withdrawn"]} == {1, 4}


def test_each_sheet_is_in_one_table(spark, tiny, scratch_dir):
    responses = read_table(spark, tiny, "survey_responses")
    refresh.refresh(responses, read_table(spark, tiny, "response_amendments"), scratch_dir)
    ids = [r.response_id for rows in _tables(spark, scratch_dir).values() for r in rows]
    assert len(ids) == len(set(ids)) == responses.agg(F.countDistinct("response_id")).first()[0]
    typed = ["label", "class_group", "distance", *RATING_COLUMNS]
    published = spark.read.parquet(f"{scratch_dir}/published")
    assert published.filter(" OR ".join(f"{c} IS NULL" for c in typed)).isEmpty()
