"""Frequency dictionaries of discrete features, learned per segment, and encoding.

A dictionary numbers the distinct texts of one feature from 0, most frequent
first, ties by text in code-point order (so '10' precedes '2'), exactly as
MLlib's StringIndexer does. The encoded value of a text is its number, as a
double. One grouped count learns the dictionaries of every feature of every
segment in a single pass: the feature columns are unpivoted into
(segment, feature, value) and counted with map-side partial aggregation; the
numbering window then runs per (segment, feature) over distinct values only.

Encoding joins each row with its segment's dictionary. The dictionary is small
(segments x features x distinct texts) and its size is counted before it is
broadcast as one row of maps per segment; above `broadcast_limit` entries the
rows are encoded by a shuffle join in long form instead, which Spark's
adaptive skew-join handling splits when a value is hot.

`sheet_dictionaries` and `encode_sheets` do the same for rows that each name all
their segments in an array, `segments`: texts are then read once per row and
not once per segment. Rows that several passes need are kept by `keep_sheets`.
Several studies can share them: `slots` then tells which of the kept features each
of their segments has.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segdrivers.session import small_batches, store

BROADCAST_LIMIT = 2_000_000
MAX_DISTINCT_PER_FEATURE = 100_000
#: Entries that `encode_sheets` sends to every task.
SENT_ENTRIES = 500_000


def _unpivot(rows: DataFrame, features: list[str], segment_col: str) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    )
    return rows.select(F.col(segment_col).alias("segment"), F.inline(pairs))


def fit_dictionaries(
    rows: DataFrame,
    features: list[str],
    segment_col: str = "segment",
    max_distinct: int = MAX_DISTINCT_PER_FEATURE,
) -> DataFrame:
    """(segment, feature, value, n, idx) for every feature text seen in each segment."""
    counts = _unpivot(rows, features, segment_col).groupBy("segment", "feature", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _numbered(counts)


def _numbered(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("segment", "feature").orderBy(F.col("n").desc(), F.col("value").asc())
    out = counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    return out.select("segment", "feature", "value", "n", "idx")


def _texts(rows: DataFrame, features: list[str]) -> list[Column]:
    """The segments of a row as one text, and its features."""
    return [F.to_json("segments").alias("segments"), *[F.col(f).cast("string").alias(f"t_{j}") for j, f in enumerate(features)]]


def _coded(batch: pa.RecordBatch, features: list[str]) -> pa.RecordBatch:
    """A batch of `_texts` and other columns with its texts numbered, in a byte each if they are few."""
    columns = batch.columns
    for i in range(len(features) + 1):
        texts = columns[i].dictionary_encode(null_encoding="encode")
        if len(texts.dictionary) < 128:
            texts = pa.DictionaryArray.from_arrays(texts.indices.cast(pa.int8()), texts.dictionary)
        columns[i] = texts
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def keep_sheets(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Rows with an array of `segments`, stored as whole batches whose texts are numbered.

    `sheet_dictionaries` and `encode_sheets` read them without unpacking a text of any row.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            coded, out = _coded(batch, features), pa.BufferOutputStream()
            with pa.ipc.new_stream(out, coded.schema) as stream:
                stream.write_batch(coded)
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["sheets"])

    return store(rows.select(*_texts(rows, features), *keep).mapInArrow(kept, "sheets binary"))


def _as_seen(batch: pa.RecordBatch, slots: dict[str, list[int]], keep: list[str]) -> Iterator[pa.RecordBatch]:
    """A kept batch once for each list of features in `slots`: its rows in segments that have these, without rows that lack one."""
    owners = batch.column(0)
    named = [json.loads(owner) for owner in owners.dictionary.to_pylist()]
    for own in dict.fromkeys(map(tuple, slots.values())):
        theirs = [[s for s in names if s in slots and tuple(slots[s]) == own] for names in named]
        seen, texts = np.array(list(map(bool, theirs)))[owners.indices.to_numpy()], [batch.column(j + 1) for j in own]
        for text in texts:
            if text.dictionary.null_count:
                seen &= ~np.array(text.dictionary.is_null())[text.indices.to_numpy()]
        segments = pa.DictionaryArray.from_arrays(owners.indices, pa.array(map(json.dumps, theirs), pa.string()))
        found = pa.RecordBatch.from_arrays([segments, *texts, *map(batch.column, keep)], names=["segments", *[f"t_{j}" for j in range(len(own))], *keep])
        yield found if seen.all() else found.filter(pa.array(seen))


def _read(rows: DataFrame, features: list[str], keep: list[str], work, form, slots: dict[str, list[int]] | None = None) -> DataFrame:
    """`work` on batches of coded `_texts` and the columns `keep` of `rows`, which may have been kept by `keep_sheets`.

    With `slots`, the features of a segment are those that were kept at its places.
    """
    if rows.columns != ["sheets"]:
        return rows.select(*_texts(rows, features), *keep).mapInArrow(lambda batches: work(_coded(b, features) for b in batches), form)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sheets in batch.column(0):
                found = pa.ipc.open_stream(sheets.as_buffer()).read_next_batch()
                if slots:
                    yield from filter(len, _as_seen(found, slots, keep))
                else:
                    yield found.select([*found.schema.names[: len(features) + 1], *keep])

    return small_batches(rows, records=10_000).mapInArrow(lambda batches: work(opened(batches)), form)


def _where(batches: Iterator[pa.RecordBatch], where: str | None) -> Iterator[pa.RecordBatch]:
    return (b.filter(b.column(b.schema.names.index(where))) if where else b for b in batches)


def sheet_dictionaries(rows: DataFrame, features: list[str], where: str | None = None, slots: dict[str, list[int]] | None = None) -> DataFrame:
    """`fit_dictionaries` of rows with an array of `segments`; with `where`, of those for which this column is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _where(batches, where):
            owners = batch.column(0)
            for j, feature in enumerate(features):
                texts = batch.column(j + 1)
                width = max(1, len(texts.dictionary))
                pair = owners.indices.to_numpy().astype(np.int64) * width + texts.indices.to_numpy()
                pairs, n = np.unique(pair, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [owners.dictionary.take(pa.array(pairs // width)), pa.array([feature] * len(pairs), pa.string()),
                     texts.dictionary.take(pa.array(pairs % width)), pa.array(n, pa.int64())], names=["segments", "feature", "value", "n"])

    counted = _read(rows, features, [where] if where else [], count, "segments string, feature string, value string, n long", slots)
    of_owners = counted.groupBy("segments", "feature", "value").agg(F.sum("n").alias("n"))
    each = of_owners.select(F.explode(F.from_json("segments", "array<string>")).alias("segment"), "feature", "value", "n")
    return _numbered(each.groupBy("segment", "feature", "value").agg(F.sum("n").alias("n")))


def encode_sheets(rows: DataFrame, dictionary: DataFrame, features: list[str], n_entries: int, keep: list[str], then=None,
                  form: str | T.StructType | None = None, where: str | None = None, slots: dict[str, list[int]] | None = None) -> DataFrame:
    """A row for each segment in `segments`: the segment, the columns `keep` and `x_<slot>`, as `encode` gives them.

    `then` makes something else of the batches of these rows, with the columns `form`. With `where`, only rows
    for which this column is true are read. Rows that were kept by `keep_sheets` need `form`, and no more than
    SENT_ENTRIES entries.
    """
    if n_entries > SENT_ENTRIES:
        rows = rows.filter(where) if where else rows
        each = rows.select(F.explode("segments").alias("segment"), "response_id", *[c for c in keep if c != "response_id"], *features)
        found = encode(each, dictionary, features, n_entries=n_entries).select("segment", *keep, *[f"x_{j}" for j in range(len(features))])
        return found.mapInArrow(then, form) if then else found
    slot, codes = {f: j for j, f in enumerate(features)}, {}
    for r in dictionary.collect():
        codes.setdefault(r["segment"], [{} for _ in features])[slot[r["feature"]]][r["value"]] = r["idx"]
    unseen = [{} for _ in features]
    names_out = ["segment", *keep, *[f"x_{j}" for j in range(len(features))]]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _where(batches, where):
            owners, texts = batch.column(0), [batch.column(j + 1) for j in range(len(features))]
            places, values = [t.indices.to_numpy() for t in texts], [t.dictionary.to_pylist() for t in texts]
            of_owner, tables, names, taken, x = owners.indices.to_numpy(), {}, [], [], [[] for _ in features]
            for k, owner in enumerate(owners.dictionary.to_pylist()):
                own = np.flatnonzero(of_owner == k)
                found = [p[own] for p in places]
                for segment in json.loads(owner):
                    if segment not in tables:
                        known = codes.get(segment, unseen)
                        tables[segment] = [np.array([known[j].get(v, np.nan) for v in of], float) for j, of in enumerate(values)]
                    names.append((segment, len(own)))
                    taken.append(own)
                    for j, table in enumerate(tables[segment]):
                        x[j].append(table[found[j]])
            if taken:
                place = pa.array(np.concatenate(taken))
                segment = pa.array([s for s, _ in names], pa.string()).take(pa.array(np.repeat(np.arange(len(names)), [n for _, n in names])))
                kept = [batch.column(len(features) + 1 + i).take(place) for i in range(len(keep))]
                coded = [pa.array(np.concatenate(found), pa.float64(), from_pandas=True) for found in x]
                yield pa.RecordBatch.from_arrays([segment, *kept, *coded], names=names_out)

    form = form or encoded_form(rows.schema, keep, len(features))
    return _read(rows, features, [*keep, *([where] if where and where not in keep else [])], (lambda batches: then(code(batches))) if then else code, form, slots)


def encoded_form(schema: T.StructType, keep: list[str], p: int) -> T.StructType:
    """The columns of encoded rows that keep columns of `schema`."""
    return T.StructType([T.StructField("segment", T.StringType()), *[T.StructField(c, schema[c].dataType) for c in keep],
                         *[T.StructField(f"x_{j}", T.DoubleType()) for j in range(p)]])


def check_dictionary(dictionary: DataFrame, max_distinct: int = MAX_DISTINCT_PER_FEATURE) -> int:
    """Count dictionary entries; fail naming the feature when one is too wide to be a category."""
    sizes = dictionary.groupBy("feature").agg(F.max("idx").alias("k"), F.count(F.lit(1)).alias("n")).collect()
    for r in sizes:
        if r["k"] is not None and r["k"] + 1 > max_distinct:
            raise ValueError(
                f"feature {r['feature']!r} has {r['k'] + 1} distinct values in one segment, "
                f"above max_distinct={max_distinct}; it is not a categorical rating"
            )
    return int(sum(r["n"] for r in sizes))


def encode(
    rows: DataFrame,
    dictionary: DataFrame,
    features: list[str],
    segment_col: str = "segment",
    key_cols: tuple[str, ...] = ("response_id",),
    out_prefix: str = "x_",
    broadcast_limit: int = BROADCAST_LIMIT,
    n_entries: int | None = None,
) -> DataFrame:
    """Append `x_<slot>` doubles: each feature text's idx in its segment's dictionary.

    A text missing from the dictionary encodes as null. `n_entries` is the
    dictionary's row count when the caller already knows it.
    """
    if n_entries is None:
        n_entries = dictionary.count()
    if n_entries <= broadcast_limit:
        maps = dictionary.groupBy(F.col("segment").alias(segment_col)).agg(
            *[
                F.map_from_entries(
                    F.collect_list(F.when(F.col("feature") == f, F.struct("value", "idx")))
                ).alias(f"_dict_{j}")
                for j, f in enumerate(features)
            ]
        )
        joined = rows.join(F.broadcast(maps), segment_col, "left")
        enc: list[Column] = [
            F.element_at(F.col(f"_dict_{j}"), F.col(f).cast("string")).cast("double").alias(f"{out_prefix}{j}")
            for j, f in enumerate(features)
        ]
        return joined.select(*rows.columns, *enc)
    # Long-form path for very wide dictionaries: one shuffle join on
    # (segment, feature, value), then a regroup of at most len(features)
    # entries per row key.
    slot_of = F.create_map(*[x for j, f in enumerate(features) for x in (F.lit(f), F.lit(j))])
    long = rows.select(
        *key_cols,
        segment_col,
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])),
    )
    coded = long.join(
        dictionary.withColumnRenamed("segment", segment_col).select(segment_col, "feature", "value", "idx"),
        [segment_col, "feature", "value"],
        "left",
    )
    slots = coded.groupBy(*key_cols, segment_col).agg(
        F.map_from_entries(F.collect_list(F.struct(slot_of[F.col("feature")], F.col("idx")))).alias("_codes")
    )
    enc = [F.col("_codes")[F.lit(j)].cast("double").alias(f"{out_prefix}{j}") for j in range(len(features))]
    return rows.join(slots.select(*key_cols, segment_col, *enc), [*key_cols, segment_col], "left")
