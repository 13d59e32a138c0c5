"""Cash allocation to cycles in order, and the scorecard built on it.

Settled cash is applied to a contract's cycles in order: cycle ``c`` is paid
on the first day the cumulative cash reaches ``R_c``, the sum of what cycles
1..c owe. Instead of pairing every cycle with every payment day, each day's
*running maximum* of cumulative cash is turned into the number of cycles it
covers (``R`` is affine in ``c``: setup, then a fixed monthly amount), and the
cycles newly covered that day get its date. Work is per contract and day,
bounded by the plan length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import add_cycles, as_of_column, days_between
from ledgerline.functions.policy import DEFAULT_POLICY, Policy
from ledgerline.functions.text import normalise_label
from ledgerline.operators.billing import billing_schedule


def cycles_covered(cash: Column, setup: Column, monthly: Column, duration: Column) -> Column:
    """How many of cycles 1..duration the requirement sums ``R_c`` cover."""
    later = F.when(monthly > 0, F.floor((cash - setup).cast("decimal(20,2)") / monthly.cast("decimal(20,2)")))
    n = (F.when(setup.isNull() | (cash < setup), F.lit(0))
         .otherwise(F.coalesce(later + 1, duration)))
    return F.least(F.greatest(n, F.lit(0)), duration).cast("int")


def cycle_cash_allocation(contracts: DataFrame, deals: DataFrame, cash: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Schedule rows with the day each was paid in full and the cash allocated.

    ``cash`` is deduplicated settled cash (any plan tag); rows match a
    contract by exact id.
    """
    schedule = billing_schedule(contracts, deals, policy).select(
        "contract_id", "cycle_number", "due_date", "expected_amount", "deal_duration",
        F.col("repayment_amount").alias("monthly"),
    )
    terms = schedule.filter(F.col("cycle_number") == 1).select(
        "contract_id", F.col("expected_amount").alias("setup"), "monthly", "deal_duration")
    daily = (
        cash.groupBy("contract_id", "payment_date").agg(F.sum("amount").alias("day_cash"))
        .join(terms, "contract_id", "inner")
    )
    by_day = Window.partitionBy("contract_id").orderBy("payment_date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = (
        daily
        .withColumn("cum", F.sum("day_cash").over(upto))
        .withColumn("cum_all", F.sum("day_cash").over(Window.partitionBy("contract_id")))
        .withColumn("peak", F.max("cum").over(upto))
        .withColumn("k", cycles_covered(F.col("peak"), F.col("setup"), F.col("monthly"), F.col("deal_duration")))
        .withColumn("k_before", F.coalesce(F.lag("k").over(by_day), F.lit(0)))
    )
    paid_days = covered.filter(F.col("k") > F.col("k_before")).select(
        "contract_id", "payment_date",
        F.explode(F.sequence(F.col("k_before") + 1, F.col("k"))).alias("cycle_number"),
    )
    totals = covered.groupBy("contract_id").agg(F.max("cum_all").alias("cum_all"))
    running_requirement = F.sum("expected_amount").over(
        Window.partitionBy("contract_id").orderBy("cycle_number").rowsBetween(Window.unboundedPreceding, -1))
    s = schedule.withColumn("required_before", F.coalesce(running_requirement, F.lit(0)))
    out = (
        s.join(paid_days, ["contract_id", "cycle_number"], "left")
        .join(totals, "contract_id", "left")
    )
    allocated = F.least(
        F.col("expected_amount"),
        F.greatest(F.lit(0), F.coalesce(F.col("cum_all"), F.lit(0)) - F.col("required_before")),
    )
    return out.select(
        "contract_id",
        F.col("cycle_number").cast("int").alias("cycle_number"),
        "due_date", "expected_amount",
        F.col("payment_date").alias("paid_date"),
        allocated.cast("decimal(22,2)").alias("allocated_amount"),
        days_between(F.col("payment_date"), F.col("due_date")).alias("days_from_due_date"),
    )


def contract_status_documented(allocation: DataFrame, contracts: DataFrame, deals: DataFrame, cash: DataFrame,
                               as_of: dt.date | str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scorecard under the documented rules: settled cash to date, no
    negative arrears, lost at 61 days and repossessed units recognised."""
    t = as_of_column(as_of)
    paid = F.col("paid_date").isNotNull() & (F.col("paid_date") <= t)
    per_contract = allocation.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("total_billing_cycles"),
        F.count_if(paid).alias("cycles_paid"),
        F.count_if(~paid).alias("cycles_unpaid"),
        F.min(F.when(~paid, F.col("due_date"))).alias("next_due_date"),
    )
    cash_to_date = (
        cash.filter(F.col("payment_date") <= t)
        .groupBy("contract_id").agg(F.sum("amount").alias("cash_to_date"))
    )
    terms = contracts.join(deals, "deal_id", "inner").select(
        "contract_id", "cost_price", "start_date", "deal_duration",
        normalise_label(F.col("contract_status")).alias("stored"),
    )
    j = per_contract.join(terms, "contract_id", "inner").join(cash_to_date, "contract_id", "left")
    paid_total = F.coalesce(F.col("cash_to_date"), F.lit(0)).cast("decimal(22,2)")
    overdue = F.greatest(F.lit(0), F.coalesce(F.datediff(t, F.col("next_due_date")), F.lit(0)))
    all_paid = F.col("cycles_paid") == F.col("total_billing_cycles")
    repossessed = F.coalesce(F.col("stored") == "repossessed", F.lit(False))
    end = add_cycles(F.col("start_date"), F.col("deal_duration"), policy.cycle_days)
    system = (
        F.when(repossessed, "retrieved").when(all_paid, "completed")
        .when(t < F.col("next_due_date"), "enabled").otherwise("locked")
    )
    business = (
        F.when(repossessed, "retrieved").when(overdue >= policy.high_risk_from, "lost")
        .when(all_paid & (t >= end), "owner").otherwise("active")
    )
    risk = (
        F.when(overdue >= 61, "high_risk").when(overdue >= 31, "medium_risk")
        .when(overdue >= 6, "low_risk").otherwise("good_standing")
    )
    return j.select(
        "contract_id", "total_billing_cycles", "cycles_paid", "cycles_unpaid",
        paid_total.alias("total_amount_paid"),
        (F.col("cost_price") - paid_total).cast("decimal(22,2)").alias("total_amount_outstanding"),
        "next_due_date",
        overdue.cast("int").alias("days_overdue"),
        system.alias("system_status"), business.alias("contract_status"), risk.alias("risk_category"),
    )
