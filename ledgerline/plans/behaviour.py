"""Repayment behaviour segments and a collections forecast.

Both start from deduplicated settled cash and the billing schedule and stay
grouped per contract (payments pre-aggregated per contract and day first, so
a bulk payer is bounded by its number of payment days).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_of_column, month_key
from ledgerline.operators.payments import cash_rows
from ledgerline.plans.models import Book

# Segment thresholds: a payer is 'stopped' after this many days without cash,
# pays 'weekly_small' amounts when the typical gap is at most this many days
# and the typical amount under this share of the monthly amount, and is
# 'lumpy' when the typical amount is at least this multiple of it.
STOPPED_AFTER_DAYS = 90
SMALL_GAP_DAYS = 10
SMALL_AMOUNT_SHARE = 0.5
LUMPY_AMOUNT_MULTIPLE = 1.5


def repayment_behaviour_segments(book: Book, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per subscription contract (plans with a monthly amount):
    segment ('regular', 'weekly_small', 'lumpy', 'stopped') and the measures
    behind it, from settled cash dated on or before ``as_of``."""
    t = as_of_column(as_of)
    plans = book.stg_contracts.join(book.stg_deals, "deal_id").filter(F.col("monthly_payment") > 0).select(
        "contract_id", "monthly_payment", "start_date")
    days = (cash_rows(book.sources.payments).filter(F.col("payment_date") <= t)
            .groupBy("contract_id", "payment_date").agg(F.sum("amount").alias("day_cash"))
            .join(plans, "contract_id", "inner"))
    w = Window.partitionBy("contract_id").orderBy("payment_date")
    gaps = days.withColumn("gap", F.datediff("payment_date", F.lag("payment_date").over(w)))
    per = gaps.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("payment_days"),
        F.percentile_approx("gap", 0.5, 1000).alias("median_gap_days"),
        F.percentile_approx(F.col("day_cash") / F.col("monthly_payment"), 0.5, 1000).cast("double")
        .alias("median_amount_ratio"),
        F.max("payment_date").alias("last_payment_date"),
    )
    out = plans.join(per, "contract_id", "left")
    since = F.datediff(t, F.coalesce(F.col("last_payment_date"), F.col("start_date")))
    segment = (
        F.when(F.col("payment_days").isNull() | (since > STOPPED_AFTER_DAYS), "stopped")
        .when((F.col("median_gap_days") <= SMALL_GAP_DAYS) & (F.col("median_amount_ratio") < SMALL_AMOUNT_SHARE),
              "weekly_small")
        .when(F.col("median_amount_ratio") >= LUMPY_AMOUNT_MULTIPLE, "lumpy")
        .otherwise("regular")
    )
    return out.select(
        "contract_id", segment.alias("segment"),
        F.coalesce(F.col("payment_days"), F.lit(0)).cast("long").alias("payment_days"),
        F.col("median_gap_days").cast("int").alias("median_gap_days"),
        "median_amount_ratio", since.alias("days_since_last_payment"),
    )


def collections_forecast(book: Book, as_of: dt.date | str | None = None, months: int = 6) -> DataFrame:
    """Expected settled cash per month for the ``months`` months after
    ``as_of`` (by default the day the latest payment was loaded): each unpaid scheduled cycle due in the month, on a contract
    not written off, weighted by the historical probability that a cycle is
    paid within its due month given the contract's risk category at the
    previous month end."""
    as_of = as_of or book.sources.payments.agg(F.max("created_at").cast("date")).first()[0]
    t = as_of_column(as_of)
    cycles = book.fct_billing_cycle
    history = book.contract_status_historical.select("contract_id", "snapshot_date", "risk_category")
    due = cycles.filter(F.col("due_date").isNotNull()).select(
        "contract_id", "due_date", "payment_date",
        F.last_day(F.add_months(F.col("due_date"), -1)).alias("snapshot_date"))
    observed = due.filter(F.col("due_date") <= t).join(history, ["contract_id", "snapshot_date"], "inner")
    rates = observed.groupBy("risk_category").agg(
        (F.count_if(F.col("payment_date") <= F.last_day("due_date")) / F.count(F.lit(1))).alias("pay_rate"))
    current = book.contract_status_current(as_of).filter(F.col("contract_status") != "lost").select(
        "contract_id", "risk_category")
    horizon_end = F.last_day(F.add_months(t, months))
    upcoming = (cycles.filter(F.col("payment_date").isNull() & (F.col("due_date") > t)
                              & (F.col("due_date") <= horizon_end))
                .join(current, "contract_id", "inner")
                # one rate per risk category: four rows at most
                .join(F.broadcast(rates), "risk_category", "left"))
    return upcoming.groupBy(month_key(F.col("due_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("cycles_due"),
        F.count_distinct("contract_id").alias("contracts"),
        F.sum("expected_amount").cast("decimal(22,2)").alias("scheduled_amount"),
        F.sum(F.col("expected_amount") * F.coalesce(F.col("pay_rate"), F.lit(0.0))).cast("decimal(22,2)")
        .alias("forecast_amount"),
    )
