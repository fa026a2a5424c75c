"""Joins of the large response table with dimension tables, safe under skew.

* `join_dimension`: broadcast the dimension when its row count (checked, not
  assumed) is under a limit; otherwise a shuffle join.
* `salted_join`: a shuffle join that first finds the hot keys of the large
  side (keys holding more than `hot_share` of its rows, e.g. the shared guest
  profile) and spreads each over `salts` tasks: the large side's hot rows get
  a salt from a hash of their own id, and the matching dimension rows are
  replicated once per salt. Other keys keep salt 0, so nothing else grows.
* `as_of_join`: the version of a dimension row valid at an event time, as an
  equi-join on the key plus a range condition on validity intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
HOT_SHARE = 0.01
SALTS = 32


def join_dimension(
    fact: DataFrame, dim: DataFrame, on, how: str = "left", broadcast_rows: int = BROADCAST_ROWS,
    salt_key: str | None = None, salt_id: str = "response_id",
) -> DataFrame:
    """Join `fact` with `dim`, broadcasting `dim` only when it is proven small."""
    if dim.count() <= broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    if salt_key is not None:
        return salted_join(fact, dim, salt_key, salt_id, how)
    return fact.join(dim, on, how)


def hot_keys(fact: DataFrame, key: str, hot_share: float = HOT_SHARE) -> list:
    """Keys holding more than `hot_share` of the rows (at most 1/hot_share of them)."""
    total = fact.count()
    if total == 0:
        return []
    rows = (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > F.lit(total * hot_share))
        .select(key)
        .collect()
    )
    return [r[0] for r in rows]


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    id_col: str,
    how: str = "left",
    condition: Column | None = None,
    salts: int = SALTS,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Shuffle join on `key` (plus an optional extra condition) with hot keys spread over salts."""
    hot = hot_keys(fact, key, hot_share)
    # null keys match nothing, so they may go anywhere
    is_hot = F.col(key).isNull() | (F.col(key).isin(hot) if hot else F.lit(False))
    f = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts))).otherwise(F.lit(0)).cast("long")
    )
    d = dim.withColumnRenamed(key, "_dkey")
    every_salt = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    d = d.withColumn(
        "_dsalt",
        F.explode(
            F.when(F.col("_dkey").isin(hot) if hot else F.lit(False), every_salt)
            .otherwise(F.array(F.lit(0).cast("long")))
        ),
    )
    cond = (f[key] == d["_dkey"]) & (f["_salt"] == d["_dsalt"])
    if condition is not None:
        cond = cond & condition
    return f.join(d, cond, how).drop("_salt", "_dsalt", "_dkey")


def as_of_join(
    fact: DataFrame,
    history: DataFrame,
    key: str,
    event_time: str,
    id_col: str = "response_id",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "left",
) -> DataFrame:
    """Attach the `history` row of the same key whose [valid_from, valid_to) holds `event_time`."""
    cond = (F.col(event_time) >= F.col(valid_from)) & (
        F.col(valid_to).isNull() | (F.col(event_time) < F.col(valid_to))
    )
    return salted_join(fact, history, key, id_col, how, condition=cond)
