from segdrivers.operators import dictionary as D


def test_frequency_codes_ties_by_text(spark):
    values = ["4", "4", "4", "5", "5", "2", "2", "10", "10", "0"]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "segment string, response_id long, rating string")
    d = D.fit_dictionaries(df, ["rating"])
    got = {r["value"]: (r["idx"], r["n"]) for r in d.collect()}
    assert {k: v[0] for k, v in got.items()} == {"4": 0, "10": 1, "2": 2, "5": 3, "0": 4}
    assert sum(v[1] for v in got.values()) == len(values)


def test_encode_per_segment_and_unseen(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("a", 3, "y"), ("b", 4, "y"), ("b", 5, "y"), ("b", 6, "x")]
    df = spark.createDataFrame(rows, "segment string, response_id long, f string")
    d = D.fit_dictionaries(df, ["f"])
    probe = spark.createDataFrame([("a", 7, "y"), ("b", 8, "x"), ("a", 9, "z")], "segment string, response_id long, f string")
    for limit in (10, 0):  # broadcast lookup and the long-form shuffle join
        enc = {r["response_id"]: r["x_0"] for r in D.encode(probe, d, ["f"], broadcast_limit=limit).collect()}
        assert enc == {7: 1.0, 8: 1.0, 9: None}


def test_wide_feature_is_rejected(spark):
    df = spark.createDataFrame([("s", i, str(i)) for i in range(50)], "segment string, response_id long, f string")
    d = D.fit_dictionaries(df, ["f"])
    try:
        D.check_dictionary(d, max_distinct=10)
    except ValueError as exc:
        assert "'f'" in str(exc)
    else:
        raise AssertionError("expected a ValueError")


def test_sheets_with_several_segments_are_coded_as_their_rows(spark, monkeypatch):
    rows = [(1, ["a", "b \"1\""], "4", 0), (2, ["a"], "10", 1), (3, ["b \"1\""], "10", 1), (4, ["a", "b \"1\""], "4", 0), (5, ["b \"1\""], "10", 1)]
    sheets = spark.createDataFrame(rows, "response_id long, segments array<string>, f string, label int")
    each = sheets.selectExpr("explode(segments) AS segment", "response_id", "f", "label")
    d = D.sheet_dictionaries(sheets, ["f"])
    assert sorted(d.collect()) == sorted(D.fit_dictionaries(each, ["f"]).collect())
    some = d.filter("segment = 'a' OR value = '4'")  # one text is unknown in the other segment
    want = sorted((r.segment, r.response_id, r.x_0 is None, r.x_0 or 0) for r in D.encode(each, some, ["f"]).collect())
    for limit in (100, 0):
        monkeypatch.setattr(D, "SENT_ENTRIES", limit)
        found = D.encode_sheets(sheets, some, ["f"], 3, ["response_id", "label"]).collect()
        assert sorted((r.segment, r.response_id, r.x_0 is None, r.x_0 or 0) for r in found) == want


def test_segments_can_take_their_own_features_of_kept_sheets(spark):
    # sheet 2 lacks g and sheet 3 lacks f: they count only where the other one is asked for
    rows = [(1, ["a", "b"], "4", "x"), (2, ["a", "b"], "10", None), (3, ["b"], None, "y"), (4, ["c"], "4", "z"), (5, ["b"], "10", "y")]
    sheets = D.keep_sheets(spark.createDataFrame(rows, "response_id long, segments array<string>, f string, g string"), ["f", "g"], ["response_id"])
    slots = {"a": [0], "b": [1]}
    d = D.sheet_dictionaries(sheets, ["slot"], slots=slots)
    assert sorted((r.segment, r.value, r.n, r.idx) for r in d.collect()) == [("a", "10", 1, 0), ("a", "4", 1, 1), ("b", "x", 1, 1), ("b", "y", 2, 0)]
    form = "segment string, response_id long, x_0 double"
    found = D.encode_sheets(sheets, d, ["slot"], 4, ["response_id"], form=form, slots=slots).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 1.0), ("a", 2, 0.0), ("b", 1, 1.0), ("b", 3, 0.0), ("b", 5, 0.0)]
