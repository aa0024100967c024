"""Running totals over a whole table without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each level of the sum adds up at most 2**FAN_BITS partial sums in one window.
FAN_BITS = 6
BLOCKS_PER_PARTITION = 16


def _sum_before(value: str, *partition: str, order: list[str]) -> Column:
    window = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _block_offsets(totals: DataFrame, group: str, bits: int) -> DataFrame:
    """``(group, block, offset)``: the sum of all lower blocks, added up level by level."""
    if bits <= FAN_BITS:
        return totals.select(group, "block", _sum_before("total", group, order=["block"]).alias("offset"))
    above = totals.withColumn("above", F.shiftright("block", FAN_BITS))
    upper = above.groupBy(group, F.col("above").alias("block")).agg(F.sum("total").alias("total"))
    offsets = _block_offsets(upper, group, bits - FAN_BITS).select(
        group, F.col("block").alias("above"), F.col("offset").alias("upper_offset")
    )
    return above.join(offsets, [group, "above"]).select(
        group, "block", (F.col("upper_offset") + _sum_before("total", group, "above", order=["block"])).alias("offset")
    )


def with_preceding_total(rows: DataFrame, group: str, key: str, value: str, ties: list[str]) -> DataFrame:
    """``rows`` with ``preceding``: the sum of ``value`` over the group's rows that sort before it.

    Rows sort by ``key``, a 64-bit hash, then by ``ties``; rows equal in all of
    them follow each other in any order.  The hash range is cut into equal
    blocks, so a group holding most of the table still spreads over all tasks:
    each block is summed where it lies, the block sums are added up in a tree
    of small windows, and a window inside each block does the rest.

    ``group`` may not be null.  ``rows`` is read several times, so pass a
    staged table.  The names ``block``, ``offset`` and ``preceding`` are taken.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (BLOCKS_PER_PARTITION * partitions - 1).bit_length())
    blocked = rows.withColumn("block", F.shiftright(key, 64 - bits))
    totals = blocked.groupBy(group, "block").agg(F.sum(value).alias("total"))
    offsets = _block_offsets(totals, group, bits)
    inside = _sum_before(value, group, "block", order=[key, *ties])
    return (
        blocked.join(offsets, [group, "block"])
        .withColumn("preceding", F.col("offset") + inside)
        .drop("block", "offset")
    )
