"""Connected components of a link table, by alternating star contractions.

Every round rewires the links twice. First each node hands its smallest known
neighbour to all its larger neighbours, then each node ties its smaller
neighbours to the smallest of them. Paths shorten exponentially, so the number
of rounds grows with the logarithm of the longest chain, and the links end as
stars around the smallest node of each component. Only ``min`` aggregates and
equi-joins are used: a node with very many links is combined before the
shuffle and its join partition can be split. Each round is checkpointed to the
shared folder, which keeps plans small and limits what a lost executor costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def _hand_minimum_up(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
    )).alias("link")).select("link.*")
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return both.filter(F.col("other") > F.col("node")).join(smallest, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _tie_smaller_together(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    is_least = F.col("low") == F.col("least")
    return links.join(smallest, "high").select(
        F.when(is_least, F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one orderable type. Returns (node,
    component) for every node that is linked to another one; component is the
    smallest node reachable. Links with a NULL end and self-links are ignored."""
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                          F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = _tie_smaller_together(_hand_minimum_up(links)).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
