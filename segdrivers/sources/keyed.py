"""Response tables that hold one row per key and are brought up to date batch by batch.

A table is plain Parquet, partitioned by range of the key. A merge adds the new
rows of the keys that it changes and leaves all files as they are; reading the
table picks the newest row of each key. So a batch costs what it holds, however
long the table has grown and however its keys are spread.

A stream that stops during a batch runs the same batch again. `merge` is for
batches that may be combined twice, as when the newest version of a sheet wins.
`merge_once` is for those that add to what is stored: rows keep the name of the
batch that changed them last, and the same batch leaves them as they are. A
table is kept by one of the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segdrivers.session import store

#: Ids in one range.
RANGE = 50_000_000
#: Keys that are sent to every task to find their rows; more of them are found by a shuffle of the table.
BROADCAST_KEYS = 3_000_000

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def _range_of(key: str, schema: T.StructType) -> Column:
    """The range of a numeric key; short tables keyed by text have one range."""
    if isinstance(schema[key].dataType, T.StringType):
        return F.lit(0).cast("long")
    return F.coalesce(F.floor(F.col(key) / RANGE), F.lit(-1)).cast("long")


def _log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that were ever merged, with the number of their merge; none if nothing has been merged yet."""
    full = T.StructType(list(schema.fields)).add("deleted", "boolean").add("merged_by", "string").add("merge_no", "long").add("key_range", "long")
    try:
        return spark.read.schema(full).parquet(path).withColumn("merge_no", F.coalesce("merge_no", F.lit(0)))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise


def _few(keys: DataFrame) -> bool:
    return keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS


def _newest(log: DataFrame, key: str) -> DataFrame:
    """The row of each key's last merge."""
    last = Window.partitionBy(key).orderBy(F.col("merge_no").desc())
    return log.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").drop("_rn")


def read(spark: SparkSession, path: str, schema: T.StructType, key: str | None = None) -> DataFrame:
    """The table's rows; its key is the first column unless named."""
    key, log = key or schema.names[0], _log(spark, path, schema)
    later = log.filter("merge_no > 1").select(key, "merge_no")
    if _few(later):  # most rows are still those of the first merge, and stay where they are
        later = later.groupBy(key).agg(F.max("merge_no").alias("last_no"))
        rows = log.join(F.broadcast(later), key, "left").filter("last_no IS NULL OR merge_no = last_no")
    else:
        rows = _newest(log, key)
    return rows.filter("NOT deleted").select(*schema.names)


def merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row that was merged, for tables whose rows tell themselves which is the newest of a key."""
    return _log(spark, path, schema).select(*schema.names)


def _of_keys(path: str, schema: T.StructType, key: str, batch: DataFrame) -> DataFrame:
    """The stored row of each key in `batch`, those of deleted keys too."""
    log, keys = _log(batch.sparkSession, path, schema), batch.select(F.col(key).alias("_key")).distinct()
    ranges = batch.select(_range_of(key, schema).alias("key_range")).distinct()
    touched = log.join(F.broadcast(ranges), "key_range", "left_semi")
    found = touched.join(F.broadcast(keys) if _few(keys) else keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return _newest(found, key).drop("merge_no", "key_range")


def _add(path: str, schema: T.StructType, key: str, rows: DataFrame) -> None:
    last = _log(rows.sparkSession, path, schema).agg(F.max("merge_no")).first()[0] or 0
    rows = rows.select(*schema.names, "deleted", "merged_by", F.lit(last + 1).cast("long").alias("merge_no"), _range_of(key, schema).alias("key_range"))
    rows.write.mode("append").partitionBy("key_range").parquet(path)


def add_new(path: str, schema: T.StructType, key: str, rows: DataFrame) -> None:
    """Add rows whose keys the table has never had; all others stay as they are."""
    new = rows.join(_log(rows.sparkSession, path, schema).select(key), key, "left_anti")
    _add(path, schema, key, new.select(*schema.names, F.lit(False).alias("deleted"), F.lit(None).cast("string").alias("merged_by")))


def merge(path: str, schema: T.StructType, key: str, batch: DataFrame, combine: Combine | None = None) -> None:
    """Put `combine(stored rows, batch)` in place of the stored rows of the keys in `batch`; without `combine`, the batch itself.

    `combine` returns one row for every key of both, the same again if the batch comes twice.
    """
    rows = combine(_of_keys(path, schema, key, batch).filter("NOT deleted").select(*schema.names), batch) if combine else batch
    _add(path, schema, key, rows.select("*", F.lit(False).alias("deleted"), F.lit(None).cast("string").alias("merged_by")))


def merge_once(path: str, schema: T.StructType, key: str, batch: DataFrame, combine: Combine, name: str) -> None:
    """As `merge`, for changes that must not be made twice: a replay of the last batch, known by its name, changes nothing.

    Keys that `combine` leaves out are deleted for good: later batches don't bring them back. No key may be null.
    """
    before = store(_of_keys(path, schema, key, batch))
    settled = F.col("deleted") | F.col("merged_by").eqNullSafe(F.lit(name))
    new = batch.join(before.filter(settled).select(key), key, "left_anti")
    stored = before.filter(~settled)
    rows = combine(stored.select(*schema.names), new).withColumn("deleted", F.lit(False))
    gone = stored.join(rows.select(key), key, "left_anti").withColumn("deleted", F.lit(True))
    columns = [*schema.names, "deleted", F.lit(name).alias("merged_by")]
    _add(path, schema, key, rows.select(*columns).unionByName(gone.select(*columns)))
