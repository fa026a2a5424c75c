import datetime as dt
import os

from pyspark.sql import functions as F

from segdrivers.plans import landing
from segdrivers.schema import RAW_RESPONSE_COLUMNS, SURVEY_RESPONSES
from segdrivers.sources import delivery
from segdrivers.sources.current import current_versions, first_receipts


def _sheet(rid, received, sat="Satisfied", comment=None):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    row = {c: None for c in RAW_RESPONSE_COLUMNS}
    row.update(response_id=rid, submitted_at=base, received_at=base + dt.timedelta(days=received),
               satisfaction=sat, travel_class="Business", flight_distance="812", comment=comment)
    for c in RAW_RESPONSE_COLUMNS[10:24]:
        row[c] = "3"
    return tuple(row[c] for c in RAW_RESPONSE_COLUMNS)


def test_current_versions_and_first_receipts(spark):
    rows = [_sheet(1, 0, "Neutral or Dissatisfied"), _sheet(1, 3), _sheet(1, 3), _sheet(2, 1), _sheet(2, 1)]
    df = spark.createDataFrame(rows, SURVEY_RESPONSES)
    cur = current_versions(df)
    assert cur.count() == 2
    got = {r["response_id"]: r["satisfaction"] for r in cur.collect()}
    assert got == {1: "Satisfied", 2: "Satisfied"}
    assert {r["response_id"]: r["satisfaction"] for r in first_receipts(df).collect()}[1] == "Neutral or Dissatisfied"
    # Idempotent.
    assert sorted(current_versions(cur).collect()) == sorted(cur.collect())


def test_deliveries_are_sorted_once_to_pick_versions(spark):
    plan = current_versions(spark.createDataFrame([_sheet(1, 0)], SURVEY_RESPONSES))._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" not in plan


def test_csv_round_trip_keeps_text_byte_for_byte(spark, scratch_dir):
    # Made-up comments with commas, quotes, line breaks and non-ASCII text.
    comments = ['ok, "fine"\nsecond line', "Ünïcödé ✈️ 日本語", "", None]
    rows = [_sheet(i + 1, i, comment=c) for i, c in enumerate(comments)]
    df = spark.createDataFrame(rows, SURVEY_RESPONSES)
    path = os.path.join(scratch_dir, "csv")
    delivery.write_survey_csv(df, path)
    back = delivery.read_survey_csv(spark, path)
    assert back.count() == len(rows)
    got = {r["response_id"]: r["comment"] for r in back.collect()}
    for i, c in enumerate(comments):
        assert (got[str(i + 1)] or "") == (c or "")
    assert all(isinstance(v, str) for v in back.first().asDict().values() if v is not None)


def test_short_and_long_csv_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "w") as f:
        f.write(",".join(RAW_RESPONSE_COLUMNS) + "\n")
        f.write("1,2\n")
        f.write(",".join(str(i) for i in range(len(RAW_RESPONSE_COLUMNS) + 2)) + "\n")
    back = delivery.read_survey_csv(spark, path).collect()
    assert back[0]["response_id"] == "1" and back[0]["passenger_id"] == "2" and back[0]["comment"] is None
    assert back[1]["comment"] == str(len(RAW_RESPONSE_COLUMNS) - 1)


def test_merge_by_day_resumes_and_replays_harmlessly(spark, scratch_dir):
    rows = [_sheet(1, 0, "Neutral or Dissatisfied"), _sheet(1, 2), _sheet(2, 1), _sheet(3, 2), _sheet(3, 5, "x")]
    df = spark.createDataFrame(rows, SURVEY_RESPONSES)
    target = os.path.join(scratch_dir, "merge")
    assert delivery.merge_by_day(spark, df, target, stop_after=2, days_per_job=1) == 2
    assert delivery.merge_by_day(spark, df, target) == 2
    assert delivery.merge_by_day(spark, df, target) == 0
    day = dt.date(2026, 3, 3)
    delivery.merge_days(spark, df, target, {day: delivery.committed_dates(spark, target)[day]})  # replay a committed date
    got = sorted(delivery.merged_table(spark, target).collect())
    assert got == sorted(current_versions(df).collect())
    late = df.unionByName(spark.createDataFrame([_sheet(4, 1)], SURVEY_RESPONSES))  # a new sheet for a merged date
    assert delivery.merge_by_day(spark, late, target) == 1
    assert sorted(delivery.merged_table(spark, target).collect()) == sorted(current_versions(late).collect())


def test_merges_of_two_inputs_stay_apart(spark, tiny, data_dir):
    for folder in (tiny, os.path.join(data_dir, "odd")):
        merged, current = (q(spark, folder) for q in (landing.incremental_response_merge, landing.dedupe_responses))
        assert merged.count() == current.count()
        assert merged.select("response_id", "received_at").exceptAll(current.select("response_id", "received_at")).isEmpty()


def test_write_by_month_replaces_only_present_months(spark, scratch_dir):
    rows = [_sheet(1, 0), _sheet(2, 40)]
    df = spark.createDataFrame(rows, SURVEY_RESPONSES)
    path = os.path.join(scratch_dir, "by_month")
    first = {r["month"]: r["n_rows"] for r in delivery.write_by_month(df, path).collect()}
    assert first == {"2026-03": 2}
    later = df.withColumn("submitted_at", F.col("submitted_at") + F.expr("INTERVAL 31 DAYS")).limit(1)
    delivery.write_by_month(later, path)
    months = {r["month"]: r["count"] for r in spark.read.parquet(path).groupBy("month").count().collect()}
    assert months == {"2026-03": 2, "2026-04": 1}


def test_csv_keeps_white_space_around_text(spark, tiny, scratch_dir):
    from segdrivers.sources.delivery import read_survey_csv, write_survey_csv

    sheets = spark.read.parquet(f"{tiny}/survey_responses.parquet")
    write_survey_csv(sheets, f"{scratch_dir}/csv")
    padded = "satisfaction <> trim(satisfaction)"
    assert read_survey_csv(spark, f"{scratch_dir}/csv").filter(padded).count() == sheets.filter(padded).count() > 0


def test_many_csv_records_make_several_files(spark, scratch_dir, monkeypatch):
    from segdrivers.schema import SURVEY_RESPONSES
    from segdrivers.sources import delivery

    monkeypatch.setattr(delivery, "CSV_RECORDS", 10)
    rows = [(i, *[None] * (len(SURVEY_RESPONSES) - 1)) for i in range(35)]
    delivery.write_survey_csv(spark.createDataFrame(rows, SURVEY_RESPONSES).coalesce(1), f"{scratch_dir}/csv")
    assert len([f for f in os.listdir(f"{scratch_dir}/csv") if f.endswith(".csv")]) == 4
    assert delivery.read_survey_csv(spark, f"{scratch_dir}/csv").count() == 35
