"""The billing fact: each contract's 30-day schedule matched to its credits.

The schedule is generated from the contract row itself (``explode`` of a
``sequence``, a narrow operator), so its size is contracts x plan length and
no cross join is involved. Credits attach on (contract, cycle = rank); credits
beyond the schedule simply find no cycle.

Contracts are dealt by their id before their cycles are made. The ledger is dealt
in the same way, so only contracts are shuffled here, and what groups the fact by
contract later needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import add_cycles, days_between
from ledgerline.functions.policy import DEFAULT_POLICY, Policy
from ledgerline.functions.rules import expected_amount, payment_timing
from ledgerline.operators.joins import dealt


def scheduled_contracts(contracts: DataFrame, deals: DataFrame) -> DataFrame:
    """Contracts on a known plan with a positive length, with the plan terms."""
    return (
        contracts.join(deals, "deal_id", "inner")
        .filter(F.col("deal_duration") > 0)
    )


def billing_schedule(contracts: DataFrame, deals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per contract and cycle 1..deal_duration with its due date and
    the amount it owes."""
    days = policy.cycle_days
    c = scheduled_contracts(contracts, deals)
    return c.select(
        "contract_id",
        "customer_id",
        "sales_rep_id",
        "deal_id",
        F.col("start_date").alias("contract_start_date"),
        add_cycles(F.col("start_date"), F.col("deal_duration"), days).cast("timestamp_ntz")
        .alias("contract_end_date"),
        "plan",
        "deal_duration",
        "cost_price",
        F.col("monthly_payment").alias("repayment_amount"),
        "setup_amount",
        F.explode(F.sequence(F.lit(1), F.col("deal_duration"))).alias("cycle_number"),
    ).select(
        "*",
        add_cycles(F.col("contract_start_date"), F.col("cycle_number") - 1, days).alias("due_date"),
        expected_amount(F.col("cycle_number"), F.col("setup_amount"), F.col("repayment_amount"))
        .alias("expected_amount"),
    ).drop("setup_amount")


FCT_BILLING_CYCLE_COLUMNS = (
    "contract_id", "customer_id", "sales_rep_id", "deal_id", "contract_start_date", "contract_end_date",
    "plan", "deal_duration", "cost_price", "repayment_amount", "cycle_number", "due_date",
    "expected_amount", "payment_date", "paid_months", "total_paid", "paid_for", "amount_paid",
    "payment_cycle", "days_from_due_date", "payment_timing",
)


def fct_billing_cycle(contracts: DataFrame, deals: DataFrame, log: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Schedule rows with the credit of the same rank, graded for timing.

    ``contracts`` and ``deals`` are staged; ``log`` is the paid-cycle log.
    """
    schedule = billing_schedule(dealt(contracts, "contract_id"), deals, policy)
    credits = log.select(
        F.col("contract_id").alias("credited_contract"),
        "payment_date",
        "paid_months",
        "total_paid",
        F.col("paid_diff").alias("paid_for"),
        F.col("payment_rank").alias("payment_cycle"),
    )
    # As a difference, the cycle is no join key: Spark would shuffle both sides again, with all cycles, to deal them by it.
    joined = schedule.join(credits, (F.col("contract_id") == F.col("credited_contract"))
                           & (F.col("payment_cycle") - F.col("cycle_number") == 0), "left")
    return joined.select(
        "contract_id", "customer_id", "sales_rep_id", "deal_id", "contract_start_date",
        "contract_end_date", "plan", "deal_duration", "cost_price", "repayment_amount",
        F.col("cycle_number").cast("int").alias("cycle_number"), "due_date", "expected_amount",
        "payment_date", "paid_months", "total_paid", "paid_for",
        (F.col("paid_for") * F.col("repayment_amount")).cast("decimal(22,2)").alias("amount_paid"),
        "payment_cycle",
        days_between(F.col("payment_date"), F.col("due_date")).alias("days_from_due_date"),
        payment_timing(F.col("payment_date"), F.col("due_date"), policy).alias("payment_timing"),
    )
