"""Streaming maintenance of the paid-cycle ledger and the scorecard.

Levels depend on every earlier payment of a contract, so a late row dated
in the past can change credits already issued. Each micro-batch therefore:

1. stores its cash as deltas per (contract, day, plan tag) under its
   ``batch_id``, replaced on replay;
2. recomputes the ledger of the contracts the batch touched from all their
   stored deltas;
3. replaces those contracts' rows in the result tables.

The result is therefore the same whatever the arrival order, and replays
are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_of_column
from ledgerline.operators import billing, ledger, status
from ledgerline.operators.joins import dealt, sized_for_join
from ledgerline.plans.models import Book
from ledgerline.sources import merged, store
from ledgerline.streaming.feed import payment_feed, run_batches
from ledgerline.streaming.tables import read_or_empty, replace_batch, replace_keys

DELTA_SCHEMA = "contract_id string, payment_date date, deal_id bigint, amount decimal(22,2)"
CREDIT_SCHEMA = ("contract_id string, cycles_credited bigint, highest_level int, total_paid decimal(22,2), "
                 "last_credit_date date")


def _store_deltas(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Store the batch's cash; returns the contracts it touches, ready to be joined."""
    paid = batch.filter(F.col("contract_id").isNotNull())
    cash = paid.filter(F.col("payment_date").isNotNull()).select("contract_id", "payment_date", "deal_id", "amount")
    deltas = (dealt(cash, "contract_id", "payment_date")
              .groupBy("contract_id", "payment_date", "deal_id").agg(F.sum("amount").alias("amount")))
    replace_batch(deltas, f"{out}/deltas", batch_id, "contract_id")
    return sized_for_join(dealt(paid.select("contract_id"), "contract_id").distinct().checkpoint())


def _touched_payments(spark: SparkSession, out: str, touched: DataFrame) -> DataFrame:
    return merged.read(spark, f"{out}/deltas").join(touched, "contract_id", "left_semi").drop("batch_id")


def credit_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("cycles_credited"),
        F.max("paid_months").alias("highest_level"),
        F.max("total_paid").cast("decimal(22,2)").alias("total_paid"),
        F.max("payment_date").alias("last_credit_date"),
    )


def stream_contract_credits(spark: SparkSession, landing_dir: str, out: str, book: Book,
                            files_per_batch: int | None = None) -> DataFrame:
    """Per subscription contract: cycles credited, highest level, cash to
    date and the last credit day, kept current as payments arrive."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = _store_deltas(batch, batch_id, out)
        payments = _touched_payments(spark, out, touched)
        log = ledger.payment_log(payments, book.stg_deals, book.stg_contracts, book.policy)
        replace_keys(spark, f"{out}/credits", "contract_id", touched, credit_summary(log))

    run_batches(payment_feed(spark, landing_dir, files_per_batch), f"{out}/_checkpoint", apply)
    return read_or_empty(spark, f"{out}/credits", CREDIT_SCHEMA)


def _progress(book: Book, contracts: DataFrame, payments: DataFrame) -> DataFrame:
    log = ledger.payment_log(payments, book.stg_deals, contracts, book.policy)
    return status.contract_progress(billing.fct_billing_cycle(contracts, book.stg_deals, log, book.policy))


EVENT_SCHEMA = ("contract_id string, event string, from_status string, to_status string, next_due_date date, "
                "as_of date, batch_id bigint")


def _lock_events(old: DataFrame, new: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts whose service state enters or leaves 'locked' between two scorecards."""
    j = new.select("contract_id", F.col("system_status").alias("to_status"), "next_due_date").join(
        old.select("contract_id", F.col("system_status").alias("from_status")), "contract_id", "left")
    changed = j.filter(~F.col("from_status").eqNullSafe(F.col("to_status"))
                       & ((F.col("to_status") == "locked") | (F.col("from_status") == "locked")))
    return changed.select(
        "contract_id", F.when(F.col("to_status") == "locked", "lock").otherwise("unlock").alias("event"),
        "from_status", "to_status", "next_due_date", F.lit(as_of).alias("as_of"))


def stream_current_status(spark: SparkSession, landing_dir: str, out: str, book: Book,
                          as_of: dt.date | str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The current scorecard at ``as_of`` (today by default), kept up to date as
    payments arrive.

    What is stored per contract is its progress, which no date enters; labels
    are worked out on reading, so a start at a later date is right for contracts
    without new payments too. Lock and unlock events (``lock_events``) come from
    due dates that passed since the date of the start before, and from payments."""
    as_of = spark.range(1).select(as_of_column(as_of).alias("d")).first()["d"]
    stored, events, dates = f"{out}/progress", f"{out}/lock_events", f"{out}/dates"
    label = lambda progress, day: status.label_progress(progress, day, book.policy)
    if not merged.exists(spark, stored):
        merged.rewrite(_progress(book, book.stg_contracts, book.stg_payments.limit(0)), stored)
    before = store.read_table(spark, dates).first()["as_of"] if store.committed_versions(spark, dates) else None
    if before != as_of:
        now = label(merged.read(spark, stored), as_of)
        then = now.limit(0) if before is None else label(merged.read(spark, stored), before)
        # Named after the date before, so that a start that stops here is made good by the next one, whatever its date.
        number = -1 - (0 if before is None else before.toordinal())
        replace_batch(_lock_events(then, now, as_of), events, number, "contract_id")
        store.publish_table(spark.createDataFrame([(as_of,)], "as_of date"), dates)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = _store_deltas(batch, batch_id, out)
        payments = _touched_payments(spark, out, touched)
        contracts = book.stg_contracts.join(touched, "contract_id", "left_semi")
        fresh = _progress(book, contracts, payments).checkpoint()
        old = merged.read(spark, stored).join(touched, "contract_id", "left_semi")
        replace_batch(_lock_events(label(old, as_of), label(fresh, as_of), as_of), events, batch_id, "contract_id")
        replace_keys(spark, stored, "contract_id", touched, fresh)

    run_batches(payment_feed(spark, landing_dir, files_per_batch), f"{out}/_checkpoint", apply)
    return label(merged.read(spark, stored), as_of)


def lock_events(spark: SparkSession, out: str) -> DataFrame:
    """All events so far; ``as_of`` is the date at which the change was seen."""
    names = [field.split()[0] for field in EVENT_SCHEMA.split(", ")]
    return read_or_empty(spark, f"{out}/lock_events", EVENT_SCHEMA).select(*names)
