"""Reproducible stratified sampling.

Each row draws a uniform number from a hash of its key and the seed, so the
draw does not depend on partitioning or row order and reruns pick the same
rows. A row is picked when its draw is below the fraction; a stratum with no
pick gets its row with the smallest draw, which is a uniform choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(2 ** 63)


def uniform_draw(key: Column, seed: int) -> Column:
    """A deterministic value in [0, 1) from ``key`` and ``seed``."""
    h = F.xxhash64(key, F.lit(seed))
    return (F.abs(h.cast("double")) / F.lit(_SCALE)) % F.lit(1.0)


def stratified_sample(df: DataFrame, key: str, strata: list[str], fraction: float, seed: int) -> DataFrame:
    """Rows picked independently with probability ``fraction`` plus one row
    for every stratum that would otherwise be empty."""
    drawn = df.withColumn("_u", uniform_draw(F.col(key), seed))
    picked = drawn.filter(F.col("_u") < fraction)
    per_stratum = drawn.groupBy(*strata).agg(
        F.min("_u").alias("_min_u"), F.min_by(F.col(key), F.col("_u")).alias("_fallback"))
    fallback = per_stratum.filter(F.col("_min_u") >= fraction).select(F.col("_fallback").alias(key))
    rescued = drawn.join(fallback, key, "left_semi")
    return picked.unionByName(rescued).drop("_u")
