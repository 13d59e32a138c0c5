"""Globally ordered listings with consecutive positions.

A window over the whole table would pull every row into one task. Instead
Spark range-partitions and sorts the rows; the sorted result is checkpointed
with ``monotonically_increasing_id`` (partition index in the high bits, row
index within the partition in the low bits), so both passes below see the
same partitions. A tiny aggregate counts rows per partition, a running sum
over those counts (one row per partition, a proven small size) gives each
partition's offset, and each row's position is its offset plus its index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with 1-based consecutive positions in ``order``, first column."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    j = ordered.join(F.broadcast(offsets), part == F.col("_part"))  # one row per partition
    return j.select((F.col("_offset") + index + 1).cast("long").alias(name), *df.columns)
