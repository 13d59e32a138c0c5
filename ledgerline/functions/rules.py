"""Business rules as Column expressions.

Each rule is a first-match ``when`` chain, shared by every model that applies
it, so the current scorecard, the monthly history and the point-in-time view
cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.dates import add_days
from ledgerline.functions.policy import DEFAULT_POLICY, Policy


def expected_amount(cycle_number: Column, setup_amount: Column, monthly_payment: Column) -> Column:
    """Cycle 1 owes the setup amount, every later cycle the monthly amount."""
    return F.when(cycle_number == 1, setup_amount).otherwise(monthly_payment)


def payment_timing(payment_date: Column, due_date: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """'on-time' by the due date, 'grace_period' within the grace days after
    it, else 'late' -- which includes unpaid cycles and unknown due dates."""
    return (
        F.when(payment_date <= due_date, F.lit("on-time"))
        .when(payment_date <= add_days(due_date, policy.grace_days), F.lit("grace_period"))
        .otherwise(F.lit("late"))
    )


def commission_rate(deal_id: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Rate by plan as an exact decimal(4,3); NULL for other plans."""
    return (
        F.when(deal_id == policy.outright_deal_id, F.lit(policy.outright_commission_rate))
        .when(deal_id == policy.subscription_deal_id, F.lit(policy.subscription_commission_rate))
        .cast("decimal(4,3)")
    )


def commission_amount(
    deal_id: Column, cost_price: Column, setup_amount: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Rate x cost price on an outright sale, rate x setup amount on a
    subscription, as an exact decimal product rounded half away from zero."""
    base = (
        F.when(deal_id == policy.outright_deal_id, cost_price * F.lit(policy.outright_commission_rate))
        .when(deal_id == policy.subscription_deal_id, setup_amount * F.lit(policy.subscription_commission_rate))
    )
    return F.round(base, 0).cast("decimal(12,0)")


def system_status(
    total_cycles: Column,
    cycles_paid: Column,
    deal_id: Column,
    next_due_date: Column,
    as_of: Column,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Service state of the installed unit at ``as_of``."""
    return (
        F.when((total_cycles == cycles_paid) | (deal_id == policy.outright_deal_id), F.lit("completed"))
        .when(as_of < next_due_date, F.lit("enabled"))
        .when(as_of >= next_due_date, F.lit("locked"))
        .otherwise(F.lit("unknown"))
    )


def business_status(
    raw_days_overdue: Column,
    total_cycles: Column,
    cycles_paid: Column,
    deal_id: Column,
    contract_end: Column,
    as_of: Column,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Business state: written off ('lost') once overdue long enough, owned
    outright or once fully paid past the end date, else 'active'.

    ``raw_days_overdue`` is NULL when nothing is due, which never counts as lost.
    """
    return (
        F.when(raw_days_overdue >= policy.lost_after_days, F.lit("lost"))
        .when(deal_id == policy.outright_deal_id, F.lit("owner"))
        .when((total_cycles == cycles_paid) & (as_of >= contract_end), F.lit("owner"))
        .otherwise(F.lit("active"))
    )


def risk_category(days_overdue: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Risk band by days overdue; NULL and negative counts are good standing."""
    d = F.coalesce(days_overdue, F.lit(0))
    return (
        F.when(d >= policy.high_risk_from, F.lit("high_risk"))
        .when(d >= policy.medium_risk_from, F.lit("medium_risk"))
        .when(d >= policy.low_risk_from, F.lit("low_risk"))
        .otherwise(F.lit("good_standing"))
    )


RISK_RANK = {"good_standing": 0, "low_risk": 1, "medium_risk": 2, "high_risk": 3}


def risk_rank(category: Column) -> Column:
    """Orderable severity of a risk category (higher is worse)."""
    expr = None
    for name, rank in RISK_RANK.items():
        expr = (F.when(category == name, F.lit(rank)) if expr is None else expr.when(category == name, F.lit(rank)))
    return expr
