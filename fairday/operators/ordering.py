"""Positions and running sums along an order, without funnelling a group into one task.

A window ``partitionBy(city).orderBy(...)`` sends every row of a city to one task; when one
city holds a large share of the data that task becomes the whole job.  Instead, rows are
range-partitioned on the full sort key, so a hot group is spread over many partitions in
order.  Each partition reports, per group, how many rows (or how much weight) it holds;
that small table of blocks gets running offsets, and each row adds its offset to its
position inside the block.  The only wide operations are the range exchange and a join
with the block table, whose size is bounded by partitions plus groups.

The tagged rows are checkpointed to the session's shared checkpoint folder before they
are used twice (for the block table and for the join): partition ids must agree between
the two uses, which neither adaptive partition coalescing nor a recomputation after a
lost executor would otherwise guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import shared_root


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_position(df: DataFrame, order: list[str | Column], groups: list[str] = (),
                     out: str = "seq", weight: str | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within ``groups`` ordered by ``order``.

    With ``weight`` the column instead holds the running sum of that column up to and
    including the row.  ``order`` should be a total order (add a tie-breaking column) so
    positions are reproducible when a task is retried.
    """
    groups = list(groups)
    keys = [F.col(g) for g in groups] + [_as_col(c) for c in order]
    # Without a fixed count adaptive execution may merge adjacent ranges, which keeps the order.
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys))
    ranged = ranged.sortWithinPartitions(*keys)
    tagged = ranged.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    w_expr = F.col(weight) if weight else F.lit(1)
    tagged = tagged.withColumn("_w", w_expr.cast("long"))
    shared_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    blocks = tagged.groupBy("_pid", *groups).agg(
        F.min("_mid").alias("_first"), F.sum("_w").alias("_block"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_block").over(before), F.lit(0)))
    joined = tagged.join(blocks.select("_pid", *groups, "_first", "_offset"), ["_pid", *groups])
    if weight is None:
        value = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    else:
        within = Window.partitionBy("_pid", *groups).orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        value = F.col("_offset") + F.sum("_w").over(within)
    return joined.withColumn(out, value.cast("long")).drop("_pid", "_mid", "_w", "_first", "_offset")


def row_hash(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 64-bit hash of whole rows, used only to break ties reproducibly."""
    return F.xxhash64(*[F.col(c) for c in (columns or df.columns)])
