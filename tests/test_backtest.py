"""Training on what was known when a month began, over sheets made up for the tests."""

import datetime as dt

from segdrivers.plans import robustness
from segdrivers.schema import RAW_RESPONSE_COLUMNS, RATING_COLUMNS, SURVEY_RESPONSES


def _sheet(rid, submitted, received, satisfied=True, rating="3"):
    row = dict.fromkeys(RAW_RESPONSE_COLUMNS)
    row.update(dict.fromkeys(RATING_COLUMNS, rating), response_id=rid, submitted_at=dt.datetime(2026, *submitted),
               received_at=dt.datetime(2026, *received), satisfaction="Satisfied" if satisfied else "Neutral or Dissatisfied")
    return tuple(row[c] for c in RAW_RESPONSE_COLUMNS)


SHEETS = [
    _sheet(1, (1, 5), (1, 5)),
    _sheet(2, (1, 6), (1, 6)), _sheet(2, (1, 6), (1, 6)), _sheet(2, (1, 6), (2, 10), satisfied=False),  # delivered twice, then changed
    _sheet(3, (1, 7), (2, 1)),  # received at the first instant of February: not known before it
    _sheet(4, (1, 8), (1, 8)), _sheet(4, (1, 8), (1, 9), rating=None),  # the newer version can't be used
    _sheet(5, (2, 3), (2, 3), rating="5"), _sheet(6, (3, 4), (3, 4), satisfied=False),
]


def test_rows_known_at_the_start_of_each_month(spark):
    rows, months = robustness.backtest_rows(spark.createDataFrame(SHEETS, SURVEY_RESPONSES))
    assert months == ["2026-01", "2026-02", "2026-03"]
    found = {(r.segment, r.response_id, r.label) for r in rows.filter("is_train").collect()}
    assert found == {("2026-02", 1, 1), ("2026-02", 2, 1), ("2026-03", 1, 1), ("2026-03", 2, 0), ("2026-03", 3, 1), ("2026-03", 5, 1)}
    tested = sorted((r.segment, r.response_id, r.label) for r in rows.filter("NOT is_train").collect())
    assert tested == [("2026-01", 1, 1), ("2026-01", 2, 0), ("2026-01", 3, 1), ("2026-02", 5, 1), ("2026-03", 6, 0)]


def test_backtest_tells_why_a_month_has_no_model(spark, scratch_dir):
    spark.createDataFrame(SHEETS, SURVEY_RESPONSES).write.parquet(f"{scratch_dir}/survey_responses.parquet")
    found = {(r.month, r.model): r for r in robustness.next_month_backtest(spark, scratch_dir).collect()}
    assert len(found) == 6
    sizes = {m: (r.status, r.n_train, r.n_test, r.n_unseen) for (m, kind), r in found.items() if kind == "svm"}
    assert sizes == {"2026-01": ("empty", 0, 0, 3), "2026-02": ("single_class", 2, 0, 1), "2026-03": ("ok", 4, 1, 0)}
    assert found["2026-02", "svm"].accuracy is None and found["2026-03", "logistic"].tp is not None
