"""Staging models: the raw sources renamed to the analytics vocabulary.

Staging never filters, trims or deduplicates; it is a projection, so Catalyst
folds it into whatever reads it and the scans stay pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import full_name, title_case


def stg_regions(regions: DataFrame) -> DataFrame:
    return regions.select(F.col("id").alias("region_id"), "region_name")


def stg_reps(reps: DataFrame) -> DataFrame:
    return reps.select(
        F.col("id").alias("sales_rep_id"),
        title_case(full_name(F.col("first_name"), F.col("last_name"))).alias("sales_rep_fullname"),
        "gender",
        F.col("date_joined").alias("entry_date"),
        F.col("date_left").alias("exit_date"),
        "region_id",
        "created_at",
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("customer_id"),
        title_case(full_name(F.col("first_name"), F.col("last_name"))).alias("customer_fullname"),
        "email",
        "phone_number",
        "gender",
        "region_id",
        F.col("rep_id").alias("sales_rep_id"),
        "signup_date",
        "created_at",
    )


def stg_deals(deals: DataFrame) -> DataFrame:
    return deals.select(
        "deal_id",
        F.col("plan_type").alias("plan"),
        F.col("signup_amount").alias("setup_amount"),
        F.col("total_cost").alias("cost_price"),
        "monthly_payment",
        F.col("duration_months").alias("deal_duration"),
        F.col("warranty_period_months").alias("warranty_duration"),
    )


def stg_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.select(
        F.col("id").alias("contract_id"),
        "customer_id",
        F.col("rep_id").alias("sales_rep_id"),
        "deal_id",
        F.col("contract_start").alias("start_date"),
        F.col("contract_end").alias("end_date"),
        "system_id",
        "contract_status",
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        F.col("id").alias("payment_id"),
        "contract_id",
        "deal_id",
        "amount",
        "payment_date",
        "payment_method",
        "payment_status",
    )
