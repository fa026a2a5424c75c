"""Distributed cumulative sums within groups, without a whole group in one task.

A window `partitionBy(group).orderBy(x)` sends every row of a group to one
task; for a group with billions of distinct values that task does not finish.
Instead the rows are range-partitioned on (group, x) into partitions of a
bounded size, each partition's per-group totals (a small table: about one row
per partition) are turned into running offsets, and the running sums inside a
partition are finished with a window over (partition, group) -- bounded by the
partition size. The range-partitioned rows are materialised first so their
partition ids stay fixed across the jobs that read them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segdrivers.session import materialize

ROWS_PER_PARTITION = 2_000_000
OFFSETS_BROADCAST_LIMIT = 1_000_000


def cumulative_sums(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    rows_per_partition: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add `cum_<c>`: the sum of c over rows of the same group up to and including this row.

    Rows should be unique per (group, order value), e.g. counts per distinct
    value; the order is then total within a group.
    """
    n = df.count()
    parts = max(1, math.ceil(n / (rows_per_partition or ROWS_PER_PARTITION)))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = materialize(
        df.repartitionByRange(parts, *[F.col(g) for g in group_cols], order).withColumn(
            "_pid", F.spark_partition_id()
        )
    )
    totals = ranged.groupBy("_pid", *group_cols).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *group_cols,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    n_offsets = parts + ranged.select(*group_cols).distinct().count() if parts > 1 else 1
    if n_offsets <= OFFSETS_BROADCAST_LIMIT:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy("_pid", *group_cols).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(offsets, ["_pid", *group_cols]).select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
    )
    return out
