"""Contract dimension and acquisition fact.

Plans and regions are lookup tables of a few rows. Customers and reps grow with
the book, so their joins are left to the planner: AQE turns them into broadcasts
when the runtime size allows, and splits a skewed rep partition when not (the
direct-sales desk sells a large share of all contracts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_key
from ledgerline.functions.policy import DEFAULT_POLICY, Policy
from ledgerline.functions.rules import commission_amount, commission_rate

CONTRACT_ACQ_COLUMNS = (
    "contract_id", "sales_rep_id", "sales_rep_fullname", "region_id", "acquisition_month", "customer_id",
    "deal_id", "plan", "cost_price", "setup_amount", "monthly_payment", "deal_duration", "commission_rate",
    "commission_amount",
)


def contract_acq(contracts: DataFrame, deals: DataFrame, reps: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per contract on a known plan sold by a known rep, with the
    rep's region and commission. Ids match exactly."""
    c = contracts.join(deals, "deal_id", "inner")
    r = reps.select("sales_rep_id", "sales_rep_fullname", "region_id")
    joined = c.join(r, "sales_rep_id", "inner")
    deal = F.col("deal_id")
    return joined.select(
        "contract_id", "sales_rep_id", "sales_rep_fullname", "region_id",
        F.col("start_date").alias("acquisition_month"),
        "customer_id", "deal_id", "plan", "cost_price", "setup_amount", "monthly_payment", "deal_duration",
        commission_rate(deal, policy).alias("commission_rate"),
        commission_amount(deal, F.col("cost_price"), F.col("setup_amount"), policy).alias("commission_amount"),
    )


def dim_contracts(contracts: DataFrame, customers: DataFrame, reps: DataFrame, regions: DataFrame,
                  deals: DataFrame) -> DataFrame:
    """One row per contract with customer, rep, region (the customer's) and
    plan attributes; unmatched parts, ids included, are NULL."""
    c = contracts.alias("c")
    cust = customers.alias("cust")
    r = reps.alias("r")
    reg = regions.alias("reg")
    d = deals.alias("d")
    start = F.col("c.start_date")
    joined = (
        c.join(cust, F.col("c.customer_id") == F.col("cust.customer_id"), "left")
        .join(r, F.col("c.sales_rep_id") == F.col("r.sales_rep_id"), "left")
        .join(reg, F.col("cust.region_id") == F.col("reg.region_id"), "left")
        .join(d, F.col("c.deal_id") == F.col("d.deal_id"), "left")
    )
    return joined.select(
        F.col("c.contract_id").alias("contract_id"),
        start.alias("contract_start_date"),
        F.col("c.system_id").alias("system_id"),
        F.col("cust.customer_id").alias("customer_id"),
        F.col("cust.customer_fullname").alias("customer_fullname"),
        F.col("cust.email").alias("customer_email"),
        F.col("cust.phone_number").alias("customer_phone"),
        F.col("cust.gender").alias("customer_gender"),
        F.col("cust.signup_date").alias("customer_signup_date"),
        F.col("r.sales_rep_id").alias("sales_rep_id"),
        F.col("r.sales_rep_fullname").alias("sales_rep_fullname"),
        F.col("r.gender").alias("rep_gender"),
        F.col("r.entry_date").alias("rep_date_joined"),
        F.col("r.exit_date").alias("rep_date_left"),
        F.col("reg.region_id").alias("region_id"),
        F.col("reg.region_name").alias("region_name"),
        F.col("d.deal_id").alias("deal_id"),
        F.col("d.plan").alias("plan"),
        F.col("d.cost_price").alias("cost_price"),
        F.col("d.deal_duration").alias("deal_duration"),
        F.col("d.monthly_payment").alias("monthly_payment"),
        F.col("d.warranty_duration").alias("warranty_duration"),
        F.year(start).alias("contract_start_year"),
        F.quarter(start).alias("contract_start_quarter"),
        F.month(start).alias("contract_start_month"),
        month_key(start).alias("contract_start_month_key"),
    )
