"""Contract scorecards: today, at any date, and at every month end.

All three group the billing fact by contract (and snapshot date) and apply
the same label rules. They differ in what counts as paid:

* the **current** scorecard counts any dated credit, even one after the
  evaluation date, and reports the largest single installment as paid;
* the **point-in-time** views (``as_of`` and the monthly history) count a
  cycle only if it was paid by the date, and report the running total.

History is built without a cross join: a contract's standing changes only with
its credits, so each credit carries the running counts and is repeated for the
month ends until the next one. No more rows are made than the result has, and as
the billing fact is already partitioned by contract, none of them is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import add_cycles, as_of_column, month_key
from ledgerline.functions.keys import surrogate_key
from ledgerline.functions.policy import DEFAULT_POLICY, Policy
from ledgerline.functions.rules import business_status, risk_category, system_status

_ATTRIBUTES = ("customer_id", "deal_id", "sales_rep_id", "contract_start_date", "deal_duration", "plan")

STATUS_COLUMNS = (
    "contract_id", "customer_id", "deal_id", "sales_rep_id", "contract_start_date", "contract_end_date",
    "plan", "cost_price", "total_billing_cycles", "cycles_paid", "cycles_unpaid", "total_amount_paid",
    "total_amount_outstanding", "ontime_payments", "late_payments", "last_due_date", "last_payment_date",
    "next_due_date", "days_overdue", "system_status", "contract_status", "risk_category",
)


def _metrics(cycles: DataFrame, keys: list[str], paid: Column, point_in_time: bool) -> DataFrame:
    late_labels = F.col("payment_timing").isin("grace_period", "late")
    on_time = F.col("payment_timing") == "on-time"
    if point_in_time:
        amount_paid = F.max(F.when(paid, F.col("total_paid")))
        last_due = F.min(F.when(paid, F.col("due_date")))
        ontime = F.count_if(paid & on_time)
        late = F.count_if(paid & late_labels)
        last_payment = F.max(F.when(paid, F.col("payment_date")))
    else:
        amount_paid = F.max(F.when(paid, F.col("expected_amount")))
        last_due = F.max(F.when(paid, F.col("due_date")))
        ontime = F.count_if(on_time)
        late = F.count_if(late_labels)
        last_payment = F.max(F.col("payment_date"))
    # Contract attributes are constant per contract, so they are grouping
    # keys rather than min() aggregates: every aggregate buffer then has a
    # fixed width and Spark plans a hash aggregate instead of sorting.
    return cycles.groupBy(*keys, *_ATTRIBUTES, "cost_price").agg(
        F.count(F.lit(1)).alias("total_billing_cycles"),
        F.count_if(paid).alias("cycles_paid"),
        F.count_if(~paid).alias("cycles_unpaid"),
        amount_paid.cast("decimal(22,2)").alias("total_amount_paid"),
        ontime.alias("ontime_payments"),
        late.alias("late_payments"),
        last_due.alias("last_due_date"),
        last_payment.alias("last_payment_date"),
        F.min(F.when(~paid, F.col("due_date"))).alias("next_due_date"),
    )


def _labels(metrics: DataFrame, as_of: Column, policy: Policy) -> DataFrame:
    raw_overdue = F.datediff(as_of, F.col("next_due_date"))
    end = add_cycles(F.col("contract_start_date"), F.col("deal_duration"), policy.cycle_days)
    total, paid, deal = F.col("total_billing_cycles"), F.col("cycles_paid"), F.col("deal_id")
    return metrics.select(
        "*",
        end.alias("contract_end_date"),
        (F.col("cost_price") - F.col("total_amount_paid")).cast("decimal(22,2)").alias("total_amount_outstanding"),
        F.coalesce(raw_overdue, F.lit(0)).alias("days_overdue"),
        system_status(total, paid, deal, F.col("next_due_date"), as_of, policy).alias("system_status"),
        business_status(raw_overdue, total, paid, deal, end, as_of, policy).alias("contract_status"),
        risk_category(raw_overdue, policy).alias("risk_category"),
    )


def contract_progress(cycles: DataFrame) -> DataFrame:
    """What the current scorecard counts per scheduled contract. It depends on
    the credits alone, so it can be stored and labelled at any date later."""
    paid = F.col("payment_date").isNotNull()
    return _metrics(cycles, ["contract_id"], paid, point_in_time=False)


def label_progress(progress: DataFrame, as_of: dt.date | str | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The current scorecard at ``as_of`` from ``contract_progress`` rows."""
    return _labels(progress, as_of_column(as_of), policy).select(*STATUS_COLUMNS)


def contract_status_current(cycles: DataFrame, as_of: dt.date | str | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per scheduled contract: progress, balance, arrears and labels
    at ``as_of`` (today by default). Any dated credit counts as paid."""
    return label_progress(contract_progress(cycles), as_of, policy)


def contract_status_as_of(cycles: DataFrame, as_of: dt.date | str | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Point-in-time scorecard: only credits dated on or before ``as_of``
    (today when omitted) count, so later payments change nothing."""
    t = as_of_column(as_of)
    paid = F.col("payment_date").isNotNull() & (F.col("payment_date") <= t)
    started = cycles.filter(F.col("contract_start_date") <= t)
    m = _metrics(started, ["contract_id"], paid, point_in_time=True)
    cols = [c for c in STATUS_COLUMNS if c not in
            ("customer_id", "sales_rep_id", "contract_start_date", "contract_end_date", "plan", "cost_price")]
    return _labels(m, t, policy).select(t.alias("as_of_date"), *cols)


def month_end_bound(contracts: DataFrame) -> Column:
    """Month end of the newest contract start, as a scalar subquery."""
    return F.last_day(contracts.agg(F.max("start_date")).scalar())


HISTORY_COLUMNS = ("historical_status_key", "snapshot_date", "snapshot_month_key") + STATUS_COLUMNS


def status_history(cycles: DataFrame, last_month_end: Column, policy: Policy = DEFAULT_POLICY,
                   after: dt.date | None = None) -> DataFrame:
    """The scorecard at every month end from each contract's start through
    ``last_month_end``; finished contracts stay in every later month. With
    ``after``, only month ends later than this one."""
    by_credit = Window.partitionBy("contract_id").orderBy(F.col("payment_date").asc_nulls_last(), "cycle_number")
    so_far = by_credit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_credit.rowsBetween(1, Window.unboundedFollowing)
    whole = by_credit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.trunc(last_month_end, "month")
    first = F.trunc("contract_start_date", "month")
    if after is not None:
        first = F.greatest(first, F.trunc(F.lit(after), "month") + F.expr("INTERVAL 1 MONTH"))
    credited = F.col("payment_date").isNotNull()
    steps = cycles.filter(F.col("contract_start_date").isNotNull()).select(
        "contract_id", *_ATTRIBUTES, "cost_price", "due_date",
        F.row_number().over(by_credit).alias("place"),
        F.trunc("payment_date", "month").alias("credit_month"),
        F.trunc(F.lead("payment_date").over(by_credit), "month").alias("next_credit_month"),
        F.count(F.lit(1)).over(whole).alias("total_billing_cycles"),
        F.max("total_paid").over(so_far).alias("total_amount_paid"),
        F.count_if(credited & (F.col("payment_timing") == "on-time")).over(so_far).alias("ontime_payments"),
        F.count_if(credited & F.col("payment_timing").isin("grace_period", "late")).over(so_far).alias("late_payments"),
        F.min("due_date").over(so_far).alias("last_due_date"),
        F.max("payment_date").over(so_far).alias("last_payment_date"),
        F.min("due_date").over(later).alias("next_due_date"),
    )

    def months(start: Column, following: Column) -> Column:
        """Months from ``start`` until the next credit, or to the end."""
        start, end = F.greatest(start, first), F.coalesce(F.least(F.add_months(following, -1), last), last)
        return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))

    # A credit's standing holds until the next one; the first row also stands for the months before any credit.
    unpaid = F.when(F.col("place") == 1, months(first, F.col("credit_month")))
    paid = F.when(F.col("credit_month").isNotNull(), months(F.col("credit_month"), F.col("next_credit_month")))
    either = F.concat(*(F.coalesce(span, F.array().cast("array<date>")) for span in (unpaid, paid)))
    rows = steps.select("*", F.explode(either).alias("month")).select(
        "*", F.last_day("month").alias("snapshot_date"), F.coalesce(F.col("month") >= F.col("credit_month"), F.lit(False)).alias("has_credit"))
    held = lambda column, otherwise=None: F.when(F.col("has_credit"), F.col(column)).otherwise(F.lit(otherwise))
    counted = rows.select(
        "contract_id", "snapshot_date", *_ATTRIBUTES, "cost_price", "total_billing_cycles",
        held("place", 0).cast("long").alias("cycles_paid"),
        (F.col("total_billing_cycles") - held("place", 0)).alias("cycles_unpaid"),
        held("total_amount_paid").cast("decimal(22,2)").alias("total_amount_paid"),
        held("ontime_payments", 0).alias("ontime_payments"), held("late_payments", 0).alias("late_payments"),
        held("last_due_date").alias("last_due_date"), held("last_payment_date").alias("last_payment_date"),
        F.when(F.col("has_credit"), F.col("next_due_date")).otherwise(F.least("due_date", "next_due_date")).alias("next_due_date"),
    )
    t = F.col("snapshot_date")
    return _labels(counted, t, policy).select(
        surrogate_key(F.col("contract_id"), t).alias("historical_status_key"),
        "snapshot_date",
        month_key(t).alias("snapshot_month_key"),
        *STATUS_COLUMNS,
    )


def contract_status_historical(cycles: DataFrame, contracts: DataFrame,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly history whose last snapshot is the month of the newest
    contract start among all (staged) contracts."""
    return status_history(cycles, month_end_bound(contracts), policy)
