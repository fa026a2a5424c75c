import random

import pytest
from pyspark.sql import functions as F

from segdrivers.operators import metrics as M
from segdrivers.operators.prefix import cumulative_sums


def _counts(spark, tp, fp, fn, tn):
    return spark.createDataFrame([("s", "m", tp, fp, fn, tn)], "segment string, model string, tp long, fp long, fn long, tn long")


def test_textbook_and_swapped_measures(spark):
    df = _counts(spark, 3, 1, 2, 4)
    t = df.select(*M.measure_columns()).first()
    assert t["accuracy"] == pytest.approx(0.7)
    assert t["precision"] == pytest.approx(0.75)
    assert t["recall"] == pytest.approx(0.6)
    assert t["f1"] == pytest.approx(2 / 3)
    assert t["auc_hard"] == pytest.approx(0.7)
    s = df.select(*M.swapped_report_columns()).first()
    assert s["printed_precision"] == pytest.approx(0.6)
    assert s["printed_recall"] == pytest.approx(0.75)
    assert s["printed_auc"] == pytest.approx(0.708333, abs=1e-6)
    assert s["printed_matrix"] == [[4, 2], [1, 3]]


def test_zero_denominators_give_null(spark):
    r = _counts(spark, 0, 0, 2, 3).select(*M.measure_columns()).first()
    assert r["accuracy"] == pytest.approx(0.6)
    assert r["precision"] is None
    assert r["recall"] == 0.0
    assert r["f1"] == 0.0


def _brute_auc(pairs):
    pos = [m for m, y in pairs if y == 1]
    neg = [m for m, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_roc_and_binned_against_brute_force(spark, monkeypatch):
    import segdrivers.operators.prefix as P

    monkeypatch.setattr(P, "ROWS_PER_PARTITION", 7)  # force several range partitions
    rnd = random.Random(3)
    rows = []
    for seg in ("a", "b"):
        for i in range(300):
            m = round(rnd.gauss(0, 1), 1)  # coarse margins: many ties
            y = 1 if rnd.random() < 1 / (1 + 2.718 ** (-2 * m)) else 0
            rows.append((seg, "logistic", i, m, y))
    df = spark.createDataFrame(rows, "segment string, model string, response_id long, margin double, label int")
    got = {r["segment"]: r["auc"] for r in M.exact_auc(M.margin_counts(df)).collect()}
    for seg in ("a", "b"):
        want = _brute_auc([(m, y) for s, _, _, m, y in rows if s == seg])
        assert got[seg] == pytest.approx(want, abs=1e-12)
        pts = sorted(
            (r["fpr"], r["tpr"]) for r in M.roc_points(df).filter(F.col("segment") == seg).collect()
        )
        area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
        assert area == pytest.approx(want, abs=1e-9)
    binned = {r["segment"]: r["approx_auc"] for r in M.binned_auc(df).collect()}
    for seg in ("a", "b"):
        assert abs(binned[seg] - got[seg]) < 0.005


def test_cumulative_sums_match_running_totals(spark):
    rnd = random.Random(5)
    rows = [(g, float(i), rnd.randint(0, 5)) for g in ("x", "y", "z") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    got = cumulative_sums(df, ["g"], "v", ["c"], rows_per_partition=9).collect()
    want = {}
    for g in ("x", "y", "z"):
        run = 0
        for _, v, c in sorted(r for r in rows if r[0] == g):
            run += c
            want[(g, v)] = run
    assert {(r["g"], r["v"]): r["cum_c"] for r in got} == want
    down = cumulative_sums(df, ["g"], "v", ["c"], descending=True, rows_per_partition=11).collect()
    total = {g: sum(c for gg, _, c in rows if gg == g) for g in ("x", "y", "z")}
    for r in down:
        assert r["cum_c"] == total[r["g"]] - want[(r["g"], r["v"])] + r["c"]


def test_roc_area_of_billions_of_rows(spark):
    from segdrivers.operators import metrics

    counted = spark.createDataFrame(
        [("all", "lr", -1.0, 0, 5_000_000_000), ("all", "lr", 1.0, 5_000_000_000, 0)], "segment string, model string, margin double, pos long, neg long")
    assert metrics.exact_auc(counted).first()["auc"] == 1.0
