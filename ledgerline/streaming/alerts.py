"""Alerts for payments that match no contract.

A stateless stream: each arriving row is anti-joined to the (static)
contracts by exact id; rows with no contract id never match and so always
alert. Output is appended to a Parquet sink with exactly-once file commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.streaming.feed import payment_feed


def unallocated_alerts(feed: DataFrame, contracts: DataFrame) -> DataFrame:
    keys = contracts.select(F.col("contract_id").alias("_known"))
    return feed.join(keys, F.col("contract_id") == F.col("_known"), "left_anti").select(
        "id", "contract_id", "amount", "payment_date", "created_at")


def stream_unallocated_alerts(spark: SparkSession, landing_dir: str, out: str, contracts: DataFrame,
                              files_per_batch: int | None = None) -> DataFrame:
    q = (unallocated_alerts(payment_feed(spark, landing_dir, files_per_batch), contracts).writeStream.format("parquet")
         .option("path", f"{out}/alerts").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/alerts")
