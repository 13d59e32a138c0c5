"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a row goes to the owner of the
first shard point clockwise from its own. A shard takes no more rows than its
bound; rows that meet a full shard continue clockwise. The bounds add up to
the number of rows, so the shards' counts differ by one at most, and a further
shard moves few rows besides those it takes.

The ring has a fixed number of cells, so where each cell's rows go follows from
one count per cell. That small plan is worked out once and joined back; rows
never pass through one place. Repeated rows are counted, not gathered.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The plan has at most this many cells, plus one further entry for each time a shard fills up.
CELLS = 1 << 16


def shard_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes in ring order."""
    cell = lambda s, v: int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8], "big") % CELLS
    return sorted((cell(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first row, row after the last,
    shard, slot of the first row), taking cells in ring order."""
    points = shard_points(shards, virtual_nodes)
    total, filled = sum(counts.values()), [0] * shards
    bound = [total // shards + (s < total % shards) for s in range(shards)]
    plan = []
    for cell, rows in sorted(counts.items()):
        start = 0
        while start < rows:
            shard = points[bisect_left(points, (cell, -1)) % len(points)][1]
            if taken := min(rows - start, bound[shard] - filled[shard]):
                plan.append((cell, start, start + taken, shard, filled[shard]))
                start, filled[shard] = start + taken, filled[shard] + taken
            if filled[shard] == bound[shard]:
                points = [p for p in points if p[1] != shard]
    return plan


def assign_shards(rows: DataFrame, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (the row's number in its
    shard, from 0 without gaps) to every row. All columns together are a row's
    key, so pass the few that identify it. NULLs are values like any other;
    an input column named shard or slot is replaced."""
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    key = F.struct(*(F.col(f"`{c}`") for c in columns))
    copies = rows.select(key.alias("row"), F.xxhash64(*(F.col(f"`{c}`") for c in columns)).alias("hash")).groupBy(
        "hash", "row").agg(F.count(F.lit(1)).alias("copies")).withColumn("cell", F.pmod("hash", F.lit(CELLS)))
    counts = {r.cell: r.n for r in copies.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}  # CELLS at most
    plan = rows.sparkSession.createDataFrame(
        place_cells(counts, shards, virtual_nodes), "cell long, start long, stop long, shard int, first_slot long")
    before = Window.partitionBy("cell").orderBy("hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = copies.withColumn("first", F.coalesce(F.sum("copies").over(before), F.lit(0)))
    last = F.col("first") + F.col("copies")
    inside = (F.col("first") < F.col("stop")) & (last > F.col("start"))
    return placed.join(F.broadcast(plan), "cell").filter(inside).select("row", "shard", F.explode(F.sequence(
        F.greatest("first", "start"), F.least(last, "stop") - 1)).alias("at"), "start", "first_slot").select(
        "row.*", "shard", (F.col("at") - F.col("start") + F.col("first_slot")).alias("slot"))
