"""Running totals within very long ordered partitions.

A window ``sum(...) over (partition by file order by line)`` sorts a whole
file in one task, which fails when one file holds a third of all lines.  The
two-level form below splits each partition into fixed-size chunks of the
order key: chunk totals are summed by a window over the (small) chunk table,
and each chunk is then summed on its own, so no task sorts more than one
chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.session import cut_lineage

CHUNK_ROWS = 1 << 16


def running_sum(df: DataFrame, partition: Sequence[str], order: str, value: str, out: str,
                chunk: int = CHUNK_ROWS) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``partition`` with
    ``order`` at most the row's own (an inclusive running total).

    ``order`` must be an integer key unique within a partition (such as a
    line number); chunks are ``order div chunk``.
    """
    return _running(df, partition, order, value, out, chunk, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b)


def running_max(df: DataFrame, partition: Sequence[str], order: str, value: str, out: str,
                chunk: int = CHUNK_ROWS) -> DataFrame:
    """Like ``running_sum``, for the largest ``value`` so far (null while there is none)."""
    return _running(df, partition, order, value, out, chunk, F.max, F.greatest)


def _running(df, partition, order, value, out, chunk, fold, join_chunks) -> DataFrame:
    partition = list(partition)
    with_chunk = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    totals = with_chunk.groupBy(*partition, "_chunk").agg(fold(value).alias("_chunk_total"))
    before = Window.partitionBy(*partition).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_chunk", fold("_chunk_total").over(before).alias("_offset"))
    within = Window.partitionBy(*partition, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        with_chunk.join(offsets, partition + ["_chunk"])
        .withColumn(out, join_chunks(F.col("_offset"), fold(value).over(within)))
        .drop("_chunk", "_offset")
    )


def rank_within(df: DataFrame, group: Sequence[str], order: str, out: str) -> DataFrame:
    """Add ``out``, the 1-based position of each row within its ``group`` by ``order``.

    Rows must be distinct in ``group + [order]``.  The table is range-
    partitioned and sorted on ``group + [order]``, so that a group with billions of rows
    spreads over many tasks.  A row's place in its task less that of the first row of its
    group, plus the counts of the group's earlier slices (a small table of one row per task
    and group), is its position: the rows move once.
    """
    group = list(group)
    # The range bounds come from a sample of the input, whose row order is not
    # fixed; store the assignment once so both uses below see the same one.
    ranged = cut_lineage(df.repartitionByRange(*group, order).sortWithinPartitions(*group, order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_at", 33))  # the task's number
    slices = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_part", *group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return ranged.join(F.broadcast(offsets), ["_part", *group]).withColumn(
        out, (F.col("_offset") + F.col("_at") + 1).cast("int")).drop("_part", "_at", "_offset")
