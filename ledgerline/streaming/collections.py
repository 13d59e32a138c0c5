"""Running daily totals of settled cash, correct under late and re-sent rows.

A re-sent payment id replaces its earlier version, so a day's total can go
down as well as up. Two tables are kept:

* ``winners``: the deduplicated payment per id;
* ``changes``: what each batch adds to a day's payments and amount, or takes away.

A batch is compared with the winners as they were when it first began, so that a
replay finds the same changes again, however far the first attempt got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.payments import PAYMENT_COLUMNS, is_settled, payment_dedup
from ledgerline.sources import merged, store
from ledgerline.streaming.feed import payment_feed, run_batches
from ledgerline.streaming.tables import read_or_empty, replace_batch

WINNER_SCHEMA = ("id string, contract_id string, deal_id bigint, amount decimal(12,2), payment_date date, "
                 "payment_method string, payment_status string, rep_id string, last_payment_date date, "
                 "next_payment_date date, created_at timestamp_ntz")
CHANGES_SCHEMA = "payment_date date, payments bigint, amount decimal(22,2), batch_id bigint"


def _cash(df: DataFrame) -> DataFrame:
    return df.filter(F.col("payment_date").isNotNull() & is_settled())


def _winners_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The winners that the first attempt at this batch found."""
    number, _, version = next(iter(store.committed(spark, f"{out}/began")), "").partition("=")
    if number != str(batch_id):
        version = store.newest(spark, f"{out}/winners") or ""
        store.commit(spark, f"{out}/began", [f"{batch_id}={version}"])
    return merged.read(spark, f"{out}/winners", version) if version else spark.createDataFrame([], WINNER_SCHEMA)


def stream_daily_collections(spark: SparkSession, landing_dir: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments and settled amount per day, over every file that has landed."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*PAYMENT_COLUMNS).filter(F.col("id").isNotNull())
        before = _winners_before(spark, out, batch_id)
        old = before.join(rows.select("id"), "id", "left_semi")
        new = merged.replace_rows(payment_dedup(old.unionByName(rows)), f"{out}/winners", "id")
        old = before.join(new.select("id"), "id", "left_semi")  # the same rows, without working the batch out again
        signed = _cash(new).withColumn("n", F.lit(1)).unionByName(_cash(old).withColumn("n", F.lit(-1)))
        changes = signed.groupBy("payment_date").agg(
            F.sum("n").alias("payments"), F.sum(F.col("n") * F.col("amount")).cast("decimal(22,2)").alias("amount"))
        replace_batch(changes.filter("payments != 0 or amount != 0"), f"{out}/changes", batch_id, "payment_date")
        merged.compact(spark, f"{out}/winners", "id")

    run_batches(payment_feed(spark, landing_dir, files_per_batch), f"{out}/_checkpoint", apply)
    return read_or_empty(spark, f"{out}/changes", CHANGES_SCHEMA).groupBy("payment_date").agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount")).filter("payments > 0")
