"""Exact ranks without putting a whole group into one task.

A plain ``row_number()`` over ``Window.partitionBy(label)`` sends every row of a
label to one task; with a handful of labels, and one label holding a third of
the rows, that task holds a third of the corpus. Instead rows are split into
(group, bucket) cells, where the bucket is a coarse key that never decreases
along the sort order. One small aggregate counts the rows of each cell, a window
over those counts gives each cell its starting offset, and the rank is that
offset plus a row number inside the cell. Only cells, not groups, meet in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs a ``limit(max_rows + 1)`` count, so it stops early on a large
    side. Beyond the bound the frame is returned unmarked and the planner (with
    adaptive execution) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bucketed_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    bucket_exprs: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Adds ``rank_col``: the 1-based position of each row within ``partition_cols``
    in ``order_cols`` order.

    ``bucket_exprs`` must never decrease along ``order_cols``; ties in
    ``order_cols`` must be broken by a unique key for ranks to be repeatable.
    Partition columns must not be null.
    """
    bucket_names = [f"_bucket{i}" for i in range(len(bucket_exprs))]
    keyed = df.select("*", *[e.alias(n) for e, n in zip(bucket_exprs, bucket_names)])
    cell = list(partition_cols) + bucket_names
    counts = keyed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_cell_rows"))
    running = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy()
    running = running.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*cell, F.coalesce(F.sum("_cell_rows").over(running), F.lit(0)).alias("_cell_offset"))
    # The offsets table has one row per non-empty cell; adaptive execution
    # broadcasts it when its measured size allows and shuffles otherwise.
    joined = keyed.join(offsets, cell)
    inner = Window.partitionBy(*cell).orderBy(*order_cols)
    ranked = joined.withColumn(rank_col, F.col("_cell_offset") + F.row_number().over(inner))
    return ranked.drop(*bucket_names, "_cell_offset")
