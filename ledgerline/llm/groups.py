"""Groups of linked nodes, named by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components

# Tasks over which the rows of one group are spread in joins.
SPREAD = 8


def join_spread(rows: DataFrame, facts: DataFrame, on: str, own: str) -> DataFrame:
    """Left join of ``rows`` with ``facts``, which hold short rows and each value
    of ``on`` once. One value may belong to a large part of all rows, so these are
    dealt by a hash of their column ``own`` as well, and the facts repeat."""
    # As one column, so that a side already dealt by the value alone is dealt anew.
    place = lambda part: F.struct(F.col(on), part.cast("int").alias("part"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    repeated = facts.withColumn("_part", parts).withColumn("_place", place(F.col("_part"))).drop("_part", on)
    return rows.withColumn("_place", place(F.pmod(F.xxhash64(own), F.lit(SPREAD)))).join(repeated, "_place", "left").drop("_place")


def smallest_members(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes``: (node, least), the smallest member that each node stands for.
    ``links``: pairs of nodes. Returns (node, group): the smallest member of all
    the nodes that links reach."""
    nodes = nodes.join(connected_components(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("root"), "least", F.col("component").isNotNull().alias("linked")).checkpoint()
    groups = nodes.filter("linked").groupBy("root").agg(F.min("least").alias("group"))
    return join_spread(nodes, groups, "root", "node").select("node", F.coalesce("group", "least").alias("group"))
