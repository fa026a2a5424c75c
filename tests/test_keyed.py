"""Tables with one row per key, over small rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segdrivers.sources import keyed

SCHEMA = T.StructType().add("id", "long").add("value", "string")


def _replace(stored, batch):
    return stored.join(batch, "id", "left_anti").unionByName(batch)


def _rows(spark, path):
    return sorted((tuple(r) for r in keyed.read(spark, path, SCHEMA).collect()), key=str)


def _add(stored, batch):
    rows = stored.unionByName(batch).groupBy("id").agg(F.array_join(F.array_sort(F.collect_list("value")), "").alias("value"))
    return rows.filter("value NOT LIKE '%x%'")


def test_merge_replaces_and_inserts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(keyed, "RANGE", 10)
    make = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    assert _rows(spark, scratch_dir) == []
    keyed.merge(scratch_dir, SCHEMA, "id", make((1, "a"), (12, "b"), (None, "n")), _replace)
    untouched = os.listdir(f"{scratch_dir}/key_range=0")
    for _ in range(2):  # the same batch again changes nothing
        keyed.merge(scratch_dir, SCHEMA, "id", make((12, "c"), (13, "d")), _replace)
        assert _rows(spark, scratch_dir) == [(1, "a"), (12, "c"), (13, "d"), (None, "n")]
    assert os.listdir(f"{scratch_dir}/key_range=0") == untouched


def test_merge_once_adds_once_and_deletes_for_good(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(keyed, "RANGE", 10)
    make = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    for name, rows, expected in (
        ("first", [(1, "a"), (2, "b"), (12, "c")], [(1, "a"), (12, "c"), (2, "b")]),
        ("second", [(1, "d"), (12, "x")], [(1, "ad"), (2, "b")]),  # x deletes all that its range holds
        ("third", [(12, "e"), (2, "e")], [(1, "ad"), (2, "be")]),
    ):
        for _ in range(2):
            keyed.merge_once(scratch_dir, SCHEMA, "id", make(*rows), _add, name)
            assert _rows(spark, scratch_dir) == expected


def test_a_stop_between_ranges_is_made_good_by_a_replay(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(keyed, "RANGE", 10)
    make = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    keyed.merge_once(scratch_dir, SCHEMA, "id", make((1, "a"), (12, "b")), _add, "first")
    keyed.merge_once(scratch_dir, SCHEMA, "id", make((1, "c")), _add, "second")  # all that was done of the batch below
    keyed.merge_once(scratch_dir, SCHEMA, "id", make((1, "c"), (12, "d")), _add, "second")
    assert _rows(spark, scratch_dir) == [(1, "ac"), (12, "bd")]


def test_a_merge_that_fails_leaves_the_table_as_it_was(spark, scratch_dir):
    batch = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    keyed.merge(scratch_dir, SCHEMA, "id", batch, _replace)
    broken = lambda stored, new: _replace(stored, new.withColumn("value", F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        keyed.merge(scratch_dir, SCHEMA, "id", batch, broken)
    assert _rows(spark, scratch_dir) == [(1, "a"), (2, "b")]


def test_a_merge_writes_only_the_keys_that_it_changes(spark, scratch_dir):
    make = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    keyed.merge_once(scratch_dir, SCHEMA, "id", make(*[(i, "a") for i in range(100)]), _add, "first")
    before = set(os.listdir(f"{scratch_dir}/key_range=0"))
    keyed.merge_once(scratch_dir, SCHEMA, "id", make((7, "b"), (8, "x")), _add, "second")
    after = set(os.listdir(f"{scratch_dir}/key_range=0"))
    assert before <= after
    added = [f"{scratch_dir}/key_range=0/{name}" for name in after - before if name.endswith(".parquet")]
    assert sorted(r.id for r in spark.read.parquet(*added).collect()) == [7, 8]
    assert _rows(spark, scratch_dir) == sorted([(i, "ab" if i == 7 else "a") for i in range(100) if i != 8], key=str)


def test_newest_rows_are_read_alike_however_many_changed(spark, scratch_dir, monkeypatch):
    make = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    for name, rows in (("first", [(1, "a"), (2, "b")]), ("second", [(1, "c"), (3, "d")]), ("third", [(1, "x"), (2, "e")])):
        keyed.merge_once(scratch_dir, SCHEMA, "id", make(*rows), _add, name)
    for few in (100, 0):
        monkeypatch.setattr(keyed, "BROADCAST_KEYS", few)
        assert _rows(spark, scratch_dir) == [(2, "be"), (3, "d")]
