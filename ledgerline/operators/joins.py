"""Joins and shuffles whose keys are often NULL, or whose size the planner misjudges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids of more rows than this are not sent through the driver to every executor.
BROADCAST_ROWS = 100_000


def sized_for_join(keys: DataFrame) -> DataFrame:
    """Checkpointed ``keys`` with the join that their number asks for. The planner
    goes by the size of compressed files, which long lists of ids exceed many
    times in memory."""
    return keys.hint("broadcast" if keys.count() <= BROADCAST_ROWS else "merge")


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into as many tasks as the session shuffles to. Left
    to itself, Spark joins partitions until they reach a size in compressed bytes,
    which narrow rows exceed many times once they are sorted or hashed."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       how: str = "left") -> DataFrame:
    """Left join where ``left_key`` may be NULL on a large share of rows.

    NULL keys can never match, but a shuffle join still hashes them all to
    one partition. They are routed around the join and re-attached with the
    right side's columns as NULL.
    """
    cond: Column = F.col(f"l.{left_key}") == F.col(f"r.{right_key}")
    keyed = left.filter(F.col(left_key).isNotNull()).alias("l").join(right.alias("r"), cond, how)
    unkeyed = left.filter(F.col(left_key).isNull())
    for field in right.schema.fields:
        if field.name not in unkeyed.columns:
            unkeyed = unkeyed.withColumn(field.name, F.lit(None).cast(field.dataType))
    keyed = keyed.select("l.*", *[F.col(f"r.{f.name}") for f in right.schema.fields if f.name not in left.columns])
    return keyed.unionByName(unkeyed.select(*keyed.columns))
