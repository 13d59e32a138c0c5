"""The paid-cycle ledger: irregular cash turned into whole paid billing cycles.

A subscription contract's *level* on a payment day is how many cycles its
cumulative cash (from payments tagged with the subscription plan) pays for:
``floor((cash - setup + monthly) / monthly)``. The first day each level is
reached is a *milestone*; a milestone that raises the level by ``k`` credits
``k`` cycles, all dated that day. The running total of every payment with a
known plan is carried alongside for reporting.

Distributed design
------------------
1. Payments are dealt by contract and day and summed to one row for each. A
   contract that holds a huge share of all rows is thereby spread over the tasks
   and reaches the windowed stage as at most one row per calendar day. Few
   payments share a day, so summing them before the shuffle too would only hold
   almost every row in memory.
2. Only then are they sorted, once, by contract and day. Running totals, levels,
   milestones, deltas and ranks all follow from that one order, without grouping
   or sorting again, so a task holds one compact row per contract and day. Both
   shuffles keep the session's number of partitions, so that tasks stay small.
3. The subscription contracts join last, when only milestones are left.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.policy import DEFAULT_POLICY, Policy
from ledgerline.operators.joins import dealt


def _plan_terms(deals: DataFrame, deal_id: int) -> tuple[Column, Column]:
    """Setup and monthly amount of one plan, from one scalar subquery."""
    terms = deals.filter(F.col("deal_id") == deal_id).agg(
        F.struct(F.max("setup_amount").alias("setup"), F.max("monthly_payment").alias("monthly"))).scalar()
    return terms.getField("setup"), terms.getField("monthly")


def _cents(money: Column) -> Column:
    return (money * 100).cast("long")


def level_of(cash: Column, setup: Column, monthly: Column) -> Column:
    """Cycles paid for by ``cash``: floor((cash - setup + monthly) / monthly).

    Computed in whole cents, so a total that is a cent short of a cycle never
    rounds up. It can be zero or negative.
    """
    num = cash - setup + monthly
    whole = F.call_function("div", num, monthly)  # rounds toward zero
    return F.when((num % monthly != 0) & ((num < 0) != (monthly < 0)), whole - 1).otherwise(whole).cast("int")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def daily_cash(payments: DataFrame, deals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cash per contract id and payment day, in whole cents, which take less
    room in a shuffle or sort than decimals.

    ``day_cents`` sums every dated payment tagged with a known plan;
    ``day_plan_cents`` only those tagged with the subscription plan, which
    alone move the level. ``has_plan_cash`` marks days with such a payment.
    Undated payments are dropped: they are never counted.
    """
    known_plans = deals.select("deal_id").distinct()
    tagged = F.col("deal_id") == policy.subscription_deal_id
    rows = (
        payments
        .filter(F.col("payment_date").isNotNull() & F.col("contract_id").isNotNull())
        .join(known_plans, "deal_id", "left_semi")
        .select("contract_id", "payment_date", _cents(F.col("amount")).alias("cents"), tagged.alias("tagged"))
    )
    return dealt(rows, "contract_id", "payment_date").groupBy("contract_id", "payment_date").agg(
        F.sum("cents").alias("day_cents"),
        F.sum(F.when(F.col("tagged"), F.col("cents"))).alias("day_plan_cents"),
        F.max("tagged").alias("has_plan_cash"),
    )


def _first_days(payments: DataFrame, deals: DataFrame, contracts: DataFrame, policy: Policy) -> DataFrame:
    """The columns of ``milestones``, and the cycles credited before each."""
    setup, monthly = _plan_terms(deals, policy.subscription_deal_id)
    by_day = Window.partitionBy("contract_id").orderBy("payment_date")
    to_date = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        dealt(daily_cash(payments, deals, policy), "contract_id")
        .withColumn("total_cents", F.sum("day_cents").over(to_date))
        .withColumn("plan_cents", F.sum(F.coalesce("day_plan_cents", F.lit(0))).over(to_date))
        .filter(F.col("has_plan_cash"))
        .select("contract_id", "payment_date", "total_cents",
                level_of(F.col("plan_cents"), _cents(setup), _cents(monthly)).alias("paid_months"))
        .filter(F.col("paid_months").isNotNull())
    )
    # Days that leave the level as it was go first, so the lists of earlier levels stay short. A refund can lower a level,
    # and then it is reached again; only its first day counts.
    first_days = (
        levels
        .withColumn("level_before", F.lag("paid_months").over(by_day))
        .filter(~F.col("paid_months").eqNullSafe(F.col("level_before")))
        .withColumn("reached", F.collect_list("paid_months").over(before))
        .filter(~F.array_contains("reached", F.col("paid_months")))
        .drop("level_before", "reached")
    )
    steps = (
        first_days
        .withColumn("paid_diff", F.col("paid_months") - F.lag("paid_months", 1, 0).over(by_day))
        .withColumn("new_cents", F.col("total_cents") - F.lag("total_cents", 1, 0).over(by_day))
        .withColumn("credited_before", F.coalesce(F.sum(F.greatest("paid_diff", F.lit(0))).over(before), F.lit(0)))
    )
    subscription = contracts.filter(F.col("deal_id") == policy.subscription_deal_id).select("contract_id", "start_date")
    return steps.join(subscription, "contract_id").select(
        "contract_id", "start_date", "payment_date",
        F.col("paid_months").cast("int").alias("paid_months"),
        _money(F.col("total_cents")).alias("total_paid"),
        F.col("paid_diff").cast("int").alias("paid_diff"),
        _money(F.col("new_cents")).alias("actual_paid_amount"),
        "credited_before",
    )


def milestones(payments: DataFrame, deals: DataFrame, contracts: DataFrame,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per (contract, level) first reached, in date order.

    Columns: contract_id, start_date, payment_date, paid_months (the level),
    total_paid (all cash to that day), paid_diff (level minus the previous
    milestone's, the first minus 0) and actual_paid_amount (cash since the
    previous milestone).
    """
    return _first_days(payments, deals, contracts, policy).drop("credited_before")


def payment_log(payments: DataFrame, deals: DataFrame, contracts: DataFrame,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per credited cycle: each milestone repeated once per cycle it
    credits, numbered 1..n per contract in date order (``payment_rank``).

    Inputs are the staged payments, plans and contracts.
    """
    expanded = _first_days(payments, deals, contracts, policy).filter(F.col("paid_diff") >= 1).select(
        "contract_id", "start_date", "payment_date", "paid_months", "total_paid", "paid_diff",
        "credited_before", F.explode(F.sequence(F.lit(1), F.col("paid_diff"))).alias("n"),
    )
    return expanded.select(
        "contract_id", "start_date", "payment_date", "paid_months", "total_paid", "paid_diff",
        (F.col("credited_before") + F.col("n")).cast("long").alias("payment_rank"),
    )
