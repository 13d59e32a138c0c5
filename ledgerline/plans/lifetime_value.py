"""Lifetime value of customers: cash so far and cash expected in the next year.

A contract's future cash is predicted from how it stood at the date: its plan,
age and balance, and how much and how recently it paid. The model learns from
the same picture a year earlier, whose following twelve months are known by
then, so nothing dated after the date is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_of_column
from ledgerline.operators.payments import cash_rows
from ledgerline.plans.models import Book

FEATURES = ("age_days", "price", "monthly", "paid", "balance", "paid_30", "paid_90", "paid_180", "silent_days", "pay_days", "expected")

# How far ahead cash is expected, and how long ago the picture lies that the model learns from.
MONTHS_AHEAD = 12


def contract_pictures(book: Book, cash: DataFrame, day: Column) -> DataFrame:
    """Per contract started by ``day``: its features on that day, and ``later``,
    the cash of the twelve months after it that ``cash`` holds. ``cash``: one row
    per contract and day."""
    d, amount = F.col("payment_date"), F.col("amount").cast("double")
    within = lambda days: F.sum(F.when((d <= day) & (d > F.date_sub(day, days)), amount))
    paid = cash.groupBy("contract_id").agg(
        F.sum(F.when(d <= day, F.col("amount"))).alias("cash_to_date"), within(30).alias("paid_30"), within(90).alias("paid_90"),
        within(180).alias("paid_180"), F.max(F.when(d <= day, d)).alias("last"), F.count_if(d <= day).alias("pay_days"),
        F.sum(F.when((d > day) & (d <= F.add_months(day, MONTHS_AHEAD)), amount)).alias("later"))
    known = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    contracts = book.stg_contracts.filter(F.col("start_date") <= day).join(book.stg_deals, "deal_id", "left")
    rows = contracts.join(paid, "contract_id", "left").select(
        "contract_id", "customer_id", F.coalesce("cash_to_date", F.lit(0)).alias("cash_to_date"), known("later").alias("later"),
        F.datediff(day, "start_date").cast("double").alias("age_days"), known("cost_price").alias("price"),
        known("monthly_payment").alias("monthly"), known("cash_to_date").alias("paid"),
        (known("cost_price") - known("cash_to_date")).alias("balance"), known("paid_30").alias("paid_30"),
        known("paid_90").alias("paid_90"), known("paid_180").alias("paid_180"),
        F.datediff(day, F.coalesce("last", "start_date")).cast("double").alias("silent_days"), known("pay_days").alias("pay_days"))
    # What the pace of the last half year would bring until the balance is paid.
    pace = F.col("paid_180") / F.greatest(F.lit(30.0), F.least(F.lit(180.0), F.col("age_days"))) * 365
    return rows.withColumn("expected", F.greatest(F.lit(0.0), F.least("balance", pace)))


def train(pictures: DataFrame, seed: int = 7) -> PipelineModel:
    """Boosted trees for ``later``, fitted by absolute error, as a few bulk payers would dominate squares."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTRegressor(labelCol="later", featuresCol="features", maxIter=20, maxDepth=5, lossType="absolute", seed=seed),
    ]).fit(pictures)


def customer_lifetime_value(book: Book, as_of: dt.date | str = "2024-06-30") -> DataFrame:
    """Per customer with a contract started by ``as_of``: settled cash to date,
    cash expected over the next twelve months, and their sum. Without contracts
    that are a year old there is nothing to learn from, and the recent pace of
    payment up to the balance is expected."""
    t = as_of_column(as_of)
    cash = cash_rows(book.sources.payments).filter((F.col("payment_date") <= t) & F.col("contract_id").isNotNull()).groupBy(
        "contract_id", "payment_date").agg(F.sum("amount").alias("amount")).checkpoint()
    past = contract_pictures(book, cash, F.add_months(t, -MONTHS_AHEAD)).checkpoint()
    now = contract_pictures(book, cash, t)
    scored = now.withColumn("prediction", F.col("expected")) if past.isEmpty() else train(past).transform(now)
    per = scored.groupBy("customer_id").agg(
        F.sum("cash_to_date").cast("decimal(22,2)").alias("cash_to_date"),
        F.sum(F.greatest(F.lit(0.0), "prediction")).alias("expected_cash"))
    return book.stg_customers.select("customer_id").join(per, "customer_id").select(
        "customer_id", "cash_to_date", "expected_cash", (F.col("cash_to_date").cast("double") + F.col("expected_cash")).alias("lifetime_value"))
