"""Portfolio reports built on the models.

Each report is a short DataFrame program over ``Book`` models. Grouped
reports rely on Spark's partial aggregation (combine map-side, then shuffle
one row per group and task), so a hot key -- the direct-sales desk, a bulk
payer, a NULL region -- never lands in one task as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_of_column, month_key
from ledgerline.functions.policy import RISK_CATEGORIES
from ledgerline.functions.rules import risk_rank
from ledgerline.functions.text import method_label, normalise_label
from ledgerline.operators import identity, ledger, listing, sampling
from ledgerline.operators import payments as pay
from ledgerline.operators.allocation import contract_status_documented as _documented
from ledgerline.operators.allocation import cycle_cash_allocation as _allocation
from ledgerline.operators.billing import billing_schedule, scheduled_contracts
from ledgerline.operators.joins import dealt, left_join_nullable
from ledgerline.plans.models import Book

AsOf = dt.date | str | None


def _sum_money(c: Column | str) -> Column:
    return F.sum(c).cast("decimal(22,2)")


def contract_customer_region(book: Book) -> DataFrame:
    """contract_id -> the customer's region id (NULL when the customer or the
    region is unknown). One row per contract."""
    cust = book.stg_customers.select("customer_id", F.col("region_id").alias("cust_region"))
    regions = book.stg_regions.select(F.col("region_id").alias("known_region"))
    return (
        left_join_nullable(book.stg_contracts.select("contract_id", "customer_id"), cust, "customer_id",
                           "customer_id")
        .transform(lambda df: left_join_nullable(df, regions, "cust_region", "known_region"))
        .select("contract_id", F.col("known_region").alias("region_id"))
    )


# ---------------------------------------------------------------- payments

def payment_dedup(book: Book) -> DataFrame:
    return pay.payment_dedup(book.sources.payments)


def cash_rows(book: Book) -> DataFrame:
    return pay.cash_rows(book.sources.payments)


def collections_monthly(book: Book) -> DataFrame:
    """Settled cash per month, customer region and payment method. Cash is
    summed per contract first, so a bulk payer, or all cash without a contract,
    meets the join as one row per month and method."""
    cash = cash_rows(book).groupBy(
        "contract_id", month_key(F.col("payment_date")).alias("month"), method_label(F.col("payment_method")).alias("method"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("cash"))
    customers = book.stg_customers.select("customer_id", "region_id")
    region = book.stg_contracts.select("contract_id", "customer_id").join(customers, "customer_id").drop("customer_id")
    return cash.join(region, "contract_id", "left").groupBy("month", "region_id", "method").agg(
        F.sum("n").alias("payments"), _sum_money("cash").alias("amount"),
        F.count_distinct("contract_id").alias("paying_contracts"),
    )


def approx_distinct_payers_monthly(book: Book) -> DataFrame:
    """Distinct paying contracts per month from a HyperLogLog++ sketch
    (relative standard deviation 1%), which merges map-side and never holds
    a month's ids in memory."""
    return cash_rows(book).groupBy(month_key(F.col("payment_date")).alias("month")).agg(
        F.approx_count_distinct("contract_id", 0.01).cast("double").alias("payers"))


def top_contracts_by_payments(book: Book, k: int = 100) -> DataFrame:
    """The ``k`` contracts with the most payment rows (a distributed top-k:
    each task keeps its own best ``k`` before the final merge)."""
    counts = (
        book.sources.payments.filter(F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(F.count(F.lit(1)).alias("payments"), _sum_money("amount").alias("amount"))
    )
    top = counts.orderBy(F.desc("payments"), F.asc("contract_id")).limit(k)
    w = Window.orderBy(F.desc("payments"), F.asc("contract_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "contract_id", "payments", "amount")


def unallocated_payments(book: Book) -> DataFrame:
    """Every payment row classified by whether and how the ledger uses it.
    Rows that share what decides this are summed before the joins."""
    p = book.sources.payments.groupBy("contract_id", "deal_id", F.col("payment_date").isNull().alias("undated")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("cash"))
    contracts = book.stg_contracts.select(F.col("contract_id").alias("k_contract"),
                                          F.col("deal_id").alias("contract_deal"))
    deals = book.stg_deals.select(F.col("deal_id").alias("k_deal"))
    rows = p.join(contracts, F.col("contract_id") == F.col("k_contract"), "left").join(
        deals, F.col("deal_id") == F.col("k_deal"), "left")
    reason = (
        F.when(F.col("k_contract").isNull(), "no_contract")
        .when(F.col("undated"), "undated")
        .when(F.col("k_deal").isNull(), "untagged")
        .when(F.col("contract_deal") == book.policy.outright_deal_id, "outright_contract")
        .when(F.col("contract_deal").isNull() | (F.col("contract_deal") != book.policy.subscription_deal_id),
              "other_plan")
        .when(F.col("deal_id") != book.policy.subscription_deal_id, "tag_mismatch")
        .otherwise("credited")
    )
    return rows.groupBy(reason.alias("reason")).agg(F.sum("n").alias("rows"), _sum_money("cash").alias("amount"))


def payment_validation_rows(book: Book) -> DataFrame:
    return pay.validate_payments(book.sources.payments, book.stg_contracts, book.stg_deals)


def payment_validation(book: Book) -> DataFrame:
    """Rows per validation reason; the reasons sum to the delivered rows."""
    return payment_validation_rows(book).groupBy("reason").agg(F.sum("copies").cast("long").alias("rows"))


def daily_collections(book: Book) -> DataFrame:
    """Settled cash per payment day (the batch form of the streaming total)."""
    return cash_rows(book).groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("payments"), _sum_money("amount").alias("amount"))


# ---------------------------------------------------------------- ledger

def payment_log_settled_only(book: Book) -> DataFrame:
    """The paid-cycle log counting settled payments only."""
    settled = book.stg_payments.filter(pay.is_settled())
    return ledger.payment_log(settled, book.stg_deals, book.stg_contracts, book.policy)


def payment_cash_deltas(book: Book) -> DataFrame:
    return book.milestones.select(
        "contract_id", "payment_date", "paid_months", "paid_diff", "total_paid", "actual_paid_amount")


def payment_expected_progress(book: Book) -> DataFrame:
    """Each subscription payment with its running total and the cycle count
    expected by its date and by its month end."""
    sub = book.policy.subscription_deal_id
    deals = book.stg_deals.select("deal_id", "monthly_payment")
    contracts = book.stg_contracts.filter(F.col("deal_id") == sub).select("contract_id", "start_date")
    rows = book.stg_payments.join(deals, "deal_id", "inner").join(contracts, "contract_id", "inner").select(
        "payment_id", "contract_id", "payment_date", "amount", "monthly_payment", "start_date")
    by_day = dealt(rows.filter(F.col("payment_date").isNotNull()), "contract_id", "payment_date")
    running = (
        dealt(by_day.groupBy("contract_id", "payment_date").agg(F.sum("amount").alias("day_cash")), "contract_id")
        .withColumn("total_paid", F.sum("day_cash").over(
            Window.partitionBy("contract_id").orderBy("payment_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .drop("day_cash")
    )
    dated = by_day.join(dealt(running, "contract_id", "payment_date"), ["contract_id", "payment_date"], "left")
    undated = rows.filter(F.col("payment_date").isNull()).withColumn("total_paid", F.lit(None).cast("decimal(22,2)"))
    allrows = dated.unionByName(undated)

    def expected(d: Column) -> Column:
        q = F.datediff(d, F.col("start_date")).cast("decimal(10,0)") / F.lit(30).cast("decimal(10,0)") + 1
        return F.round(q, 6).cast("decimal(16,6)")

    return allrows.select(
        "payment_id", "contract_id", "payment_date",
        F.col("total_paid").cast("decimal(22,2)").alias("total_paid"),
        "monthly_payment",
        expected(F.col("payment_date")).alias("expected_paid_months"),
        expected(F.last_day("payment_date")).alias("expected_paid_months_month_end"),
    )


def overpayment_credits(book: Book) -> DataFrame:
    """Subscription contracts credited with more cycles than their plan has."""
    plan = book.stg_contracts.join(book.stg_deals, "deal_id", "inner").select(
        "contract_id", "deal_duration", "cost_price")
    log = book.payment_log.join(plan, "contract_id", "inner")
    per = log.groupBy("contract_id").agg(
        F.count_if(F.col("payment_rank") > F.col("deal_duration")).alias("surplus_cycles"),
        F.max("total_paid").alias("total_paid"),
        F.min("cost_price").alias("cost_price"),
    )
    return per.filter(F.col("surplus_cycles") > 0).select(
        "contract_id", "surplus_cycles", F.col("total_paid").cast("decimal(22,2)").alias("total_paid"),
        "cost_price", (F.col("total_paid") - F.col("cost_price")).cast("decimal(22,2)").alias("surplus_amount"))


def cash_vs_credit_reconciliation(book: Book) -> DataFrame:
    """Per subscription contract: cash received against credited value and
    the amount the billing fact reports."""
    sub = book.policy.subscription_deal_id
    cycles = book.fct_billing_cycle.filter(F.col("deal_id") == sub)
    paid = F.col("payment_date").isNotNull()
    per = cycles.groupBy("contract_id").agg(
        F.count_if(paid).alias("cycles_paid"),
        F.coalesce(F.sum(F.when(paid, F.col("expected_amount"))), F.lit(0)).cast("decimal(22,2)")
        .alias("credited_value"),
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("decimal(22,2)").alias("reported_amount_paid"),
    )
    cash = (
        book.stg_payments.filter(F.col("payment_date").isNotNull())
        .join(book.stg_deals.select("deal_id"), "deal_id", "left_semi")
        .groupBy("contract_id").agg(F.sum("amount").alias("cash"))
    )
    j = per.join(cash, "contract_id", "left")
    received = F.coalesce(F.col("cash"), F.lit(0)).cast("decimal(22,2)")
    return j.select(
        "contract_id", received.alias("cash_received"), "cycles_paid", "credited_value", "reported_amount_paid",
        (received - F.col("credited_value")).cast("decimal(22,2)").alias("difference"))


def cycle_cash_allocation(book: Book) -> DataFrame:
    return _allocation(book.stg_contracts, book.stg_deals, cash_rows(book), book.policy)


def contract_status_documented(book: Book, as_of: AsOf = None) -> DataFrame:
    cash = cash_rows(book)
    return _documented(_allocation(book.stg_contracts, book.stg_deals, cash, book.policy),
                       book.stg_contracts, book.stg_deals, cash, as_of, book.policy)


# ---------------------------------------------------------------- billing

def cycle_status_detail(book: Book, as_of: AsOf = None) -> DataFrame:
    t = as_of_column(as_of)
    paid = F.col("payment_date").isNotNull()
    overdue = ~paid & (F.col("due_date") < t)
    status = F.when(paid, "paid").when(overdue, "overdue").otherwise("pending")
    return book.fct_billing_cycle.select(
        "contract_id", "cycle_number", "sales_rep_id", "due_date", "payment_date",
        status.alias("cycle_status"),
        F.when(overdue, F.datediff(t, F.col("due_date"))).otherwise(F.lit(0)).alias("cycle_days_overdue"),
        (paid & F.col("payment_timing").isin("on-time", "grace_period")).alias("incentive_eligible"),
    )


def rep_incentive_cycles_monthly(book: Book) -> DataFrame:
    paid = book.fct_billing_cycle.filter(F.col("payment_date").isNotNull())
    on_time = F.count_if(F.col("payment_timing") == "on-time")
    grace = F.count_if(F.col("payment_timing") == "grace_period")
    return paid.groupBy("sales_rep_id", month_key(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("paid_cycles"), on_time.alias("on_time"), grace.alias("grace"),
        (on_time + grace).alias("qualifying"))


def payment_timing_distribution(book: Book) -> DataFrame:
    rows = book.fct_billing_cycle.filter(F.col("payment_date").isNotNull() & F.col("due_date").isNotNull())
    return rows.groupBy(month_key(F.col("due_date")).alias("month"), "payment_timing").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.avg("days_from_due_date").cast("double").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_from_due_date)").cast("int").alias("median_days"),
        F.min("days_from_due_date").alias("min_days"),
        F.max("days_from_due_date").alias("max_days"),
    )


def approx_payment_delay_quantiles(book: Book) -> DataFrame:
    """Delay quantiles per customer region from a mergeable quantile sketch
    (rank error 1/10000)."""
    rows = book.fct_billing_cycle.filter(F.col("payment_date").isNotNull() & F.col("due_date").isNotNull())
    region = book.dim_contracts.select("contract_id", "region_id")
    q = F.percentile_approx("days_from_due_date", [0.5, 0.9, 0.99], 10000)
    return rows.join(region, "contract_id", "left").groupBy("region_id").agg(
        F.count(F.lit(1)).alias("cycles"), q.alias("q")
    ).select("region_id", "cycles", F.col("q")[0].cast("int").alias("p50"),
             F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def collection_efficiency(book: Book) -> DataFrame:
    cycles = billing_schedule(book.stg_contracts, book.stg_deals, book.policy)
    billed = cycles.filter(F.col("due_date").isNotNull()).groupBy(
        month_key(F.col("due_date")).alias("month")).agg(F.sum("expected_amount").alias("billed"))
    scheduled = scheduled_contracts(book.stg_contracts, book.stg_deals).select("contract_id")
    collected = (
        cash_rows(book).join(scheduled, "contract_id", "left_semi")
        .groupBy(month_key(F.col("payment_date")).alias("month")).agg(F.sum("amount").alias("collected"))
    )
    j = billed.join(collected, "month", "full")
    b = F.coalesce(F.col("billed"), F.lit(0)).cast("decimal(22,2)")
    c = F.coalesce(F.col("collected"), F.lit(0)).cast("decimal(22,2)")
    eff = F.when(b != 0, F.round(c / b, 4)).cast("decimal(12,4)")
    return j.select("month", b.alias("billed"), c.alias("collected"), eff.alias("efficiency"))


def expected_cashflow_schedule(book: Book, as_of: AsOf = None) -> DataFrame:
    t = as_of_column(as_of)
    live = book.contract_status_current(as_of).filter(F.col("contract_status") != "lost").select("contract_id")
    due = book.fct_billing_cycle.filter(F.col("payment_date").isNull() & (F.col("due_date") > t))
    return due.join(live, "contract_id", "left_semi").groupBy(month_key(F.col("due_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("cycles"), F.count_distinct("contract_id").alias("contracts"),
        _sum_money("expected_amount").alias("amount"))


def payment_seasonality(book: Book, as_of: AsOf = None) -> DataFrame:
    """How much better or worse than usual the subscription customers of each
    region pay in each calendar month.

    A month's share of cycles paid on time or within grace is divided by its
    trend, a thirteen-month average centred on it. The index of a calendar month
    is the mean of these ratios, scaled so that a region's indexes average 1.
    Only due months over by ``as_of`` and their grace days count (by default the
    day the latest payment was loaded)."""
    t = as_of_column(as_of) if as_of else book.sources.payments.agg(F.to_date(F.max("created_at"))).scalar()
    cycles = book.fct_billing_cycle.filter(
        (F.col("deal_id") == book.policy.subscription_deal_id)
        & (F.date_add(F.last_day("due_date"), book.policy.grace_days) <= t))
    well = F.col("payment_date").isNotNull() & F.col("payment_timing").isin("on-time", "grace_period")
    shares = cycles.join(contract_customer_region(book), "contract_id", "left").groupBy(
        "region_id", (F.year("due_date") * 12 + F.month("due_date") - 1).alias("month")).agg(
        (F.count_if(well) / F.count(F.lit(1))).alias("share"))
    near = Window.partitionBy("region_id").orderBy("month")  # one row per region and month from here on
    trend = (F.sum("share").over(near.rangeBetween(-6, 5)) + F.sum("share").over(near.rangeBetween(-5, 6))) / 24
    ratios = shares.select(
        "region_id", (F.col("month") % 12 + 1).cast("int").alias("calendar_month"), "share", trend.alias("trend"),
        F.count(F.lit(1)).over(near.rangeBetween(-6, 6)).alias("around"),
    ).filter((F.col("around") == 13) & (F.col("trend") > 0))
    means = ratios.groupBy("region_id", "calendar_month").agg(
        F.count(F.lit(1)).alias("years"), F.avg(F.col("share") / F.col("trend")).alias("ratio"))
    level = F.avg("ratio").over(Window.partitionBy("region_id"))
    return means.select("region_id", "calendar_month", "years",
                        F.when(level != 0, F.col("ratio") / level).alias("seasonal_index"))


# ---------------------------------------------------------------- current status

def arrears_aging(book: Book, as_of: AsOf = None) -> DataFrame:
    d = F.col("days_overdue")
    bucket = (F.when(d <= 0, "current").when(d <= 30, "1-30").when(d <= 60, "31-60")
              .when(d <= 90, "61-90").otherwise("91+"))
    cur = book.contract_status_current(as_of)
    return cur.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("contracts"),
        _sum_money(F.coalesce(F.col("total_amount_outstanding"), F.col("cost_price"))).alias("outstanding"),
        _sum_money("cost_price").alias("cost"))


def customer_exposure(book: Book, as_of: AsOf = None) -> DataFrame:
    cur = book.contract_status_current(as_of)
    names = F.array(*[F.lit(n) for n in RISK_CATEGORIES])
    return cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("contract_status") == "active").alias("open_contracts"),
        F.coalesce(F.sum("total_amount_outstanding"), F.lit(0)).cast("decimal(22,2)").alias("outstanding"),
        F.max(risk_rank(F.col("risk_category"))).alias("worst_rank"),
        F.max("days_overdue").alias("max_days_overdue"),
    ).select("customer_id", "contracts", "open_contracts", "outstanding",
             F.element_at(names, F.col("worst_rank") + 1).alias("worst_risk"), "max_days_overdue")


def region_portfolio_summary(book: Book, as_of: AsOf = None) -> DataFrame:
    cur = book.contract_status_current(as_of)
    dim = book.dim_contracts.select("contract_id", "region_id", "region_name")
    s = F.col("contract_status")
    return cur.join(dim, "contract_id", "left").groupBy("region_id").agg(
        F.max("region_name").alias("region_name"),
        F.count(F.lit(1)).alias("contracts"),
        F.coalesce(F.sum("total_amount_outstanding"), F.lit(0)).cast("decimal(22,2)").alias("outstanding"),
        F.count_if(s == "active").alias("active"),
        F.count_if(s == "owner").alias("owner"),
        F.count_if(s == "lost").alias("lost"),
        F.avg("days_overdue").cast("double").alias("avg_days_overdue"),
    )


def rep_departure_book(book: Book, as_of: AsOf = None) -> DataFrame:
    t = as_of_column(as_of)
    left_reps = book.sources.reps.filter(F.col("date_left") <= t).select(F.col("id").alias("rep_id"), "date_left")
    cur = book.contract_status_current(as_of).select(
        "contract_id", "contract_status", "total_amount_outstanding", F.lit(True).alias("scheduled"))
    contracts = book.sources.contracts.select(F.col("id").alias("contract_id"), "rep_id")
    book_rows = contracts.join(left_reps, "rep_id", "inner").join(cur, "contract_id", "left")
    s = F.col("contract_status")
    return book_rows.groupBy("rep_id").agg(
        F.min("date_left").alias("date_left"),
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("scheduled")).alias("scheduled"),
        F.count_if(s == "active").alias("active"),
        F.count_if(s == "lost").alias("lost"),
        F.coalesce(F.sum("total_amount_outstanding"), F.lit(0)).cast("decimal(22,2)").alias("outstanding"),
    )


def rep_performance_monthly(book: Book, as_of: AsOf = None) -> DataFrame:
    cur = book.contract_status_current(as_of).select("contract_id", "contract_status", "risk_category")
    acq = book.contract_acq.join(cur, "contract_id", "left")
    return acq.groupBy("sales_rep_id", month_key(F.col("acquisition_month")).alias("month")).agg(
        F.max("sales_rep_fullname").alias("sales_rep_fullname"),
        F.count(F.lit(1)).alias("contracts_acquired"),
        F.sum("commission_amount").cast("decimal(22,0)").alias("commission_total"),
        F.count_if(F.col("contract_status") == "lost").alias("lost_now"),
        F.count_if(F.col("risk_category").isin("medium_risk", "high_risk")).alias("at_risk_now"),
    )


def status_label_disagreement(book: Book, as_of: AsOf = None) -> DataFrame:
    cur = book.contract_status_current(as_of).select("contract_id", F.col("contract_status").alias("computed"))
    stored = book.stg_contracts.select(
        "contract_id", F.coalesce(normalise_label(F.col("contract_status")), F.lit("active")).alias("stored"))
    return stored.join(cur, "contract_id", "inner").groupBy("stored", "computed").agg(
        F.count(F.lit(1)).alias("contracts")).withColumn("agree", F.col("stored") == F.col("computed"))


def contract_progress_metrics(book: Book, as_of: AsOf = None) -> DataFrame:
    t = as_of_column(as_of)
    cur = book.contract_status_current(as_of)
    cycles = book.fct_billing_cycle.groupBy("contract_id").agg(
        F.count_if(F.col("payment_date").isNotNull()
                   & F.col("payment_timing").isin("on-time", "grace_period")).alias("incentive_qualifying_payments"),
        F.count_if(F.col("payment_date").isNull() & (F.col("due_date") < t)).alias("overdue_cycle_count"),
    )
    worst = (
        book.contract_status_historical.filter(F.col("snapshot_date") <= t)
        .groupBy("contract_id").agg(F.max("days_overdue").alias("hist_worst"))
    )
    j = cur.join(cycles, "contract_id", "left").join(worst, "contract_id", "left")
    paid = F.col("cycles_paid").cast("decimal(20,0)")
    pct = F.round(paid * 100 / F.col("total_billing_cycles").cast("decimal(20,0)"), 2).cast("decimal(5,2)")
    rate = F.when(F.col("cycles_paid") > 0,
                  F.round(F.col("ontime_payments").cast("decimal(20,0)") / paid, 4)).cast("decimal(5,4)")
    return j.select(
        "contract_id", pct.alias("percent_paid"), rate.alias("on_time_payment_rate"),
        F.coalesce(F.col("incentive_qualifying_payments"), F.lit(0)).alias("incentive_qualifying_payments"),
        F.datediff(t, F.col("last_payment_date")).alias("days_since_last_payment"),
        F.greatest(F.col("days_overdue"), F.col("hist_worst")).alias("max_days_overdue"),
        F.coalesce(F.col("overdue_cycle_count"), F.lit(0)).alias("overdue_cycle_count"),
    )


# ---------------------------------------------------------------- history

def cohort_repayment_curves(book: Book) -> DataFrame:
    h = book.contract_status_historical
    start, snap = F.col("contract_start_date"), F.col("snapshot_date")
    months = (F.year(snap) * 12 + F.month(snap)) - (F.year(start) * 12 + F.month(start))
    return h.groupBy(month_key(start).alias("cohort"), "deal_id", months.cast("int").alias("months_since_start")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("cycles_paid").cast("long").alias("cycles_paid"),
        F.sum("total_billing_cycles").cast("long").alias("cycles_total"),
        F.count_if(F.col("contract_status") == "lost").alias("_lost"),
    ).select("cohort", "deal_id", "months_since_start", "contracts", "cycles_paid", "cycles_total",
             (F.col("cycles_paid") / F.col("cycles_total")).cast("double").alias("paid_share"),
             (F.col("_lost") / F.col("contracts")).cast("double").alias("lost_share"))


def portfolio_at_risk_monthly(book: Book) -> DataFrame:
    h = book.contract_status_historical
    exposure = F.coalesce(F.col("total_amount_outstanding"), F.col("cost_price"), F.lit(0))
    d = F.col("days_overdue")
    agg = h.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("contracts"),
        _sum_money(exposure).alias("exposure_total"),
        F.sum(F.when(d >= 30, exposure).otherwise(0)).alias("e30"),
        F.sum(F.when(d >= 60, exposure).otherwise(0)).alias("e60"),
        F.sum(F.when(d >= 90, exposure).otherwise(0)).alias("e90"),
    )
    total = F.col("exposure_total")

    def share(c: str) -> Column:
        return F.when(total != 0, F.col(c).cast("double") / total.cast("double"))

    return agg.select("snapshot_date", "contracts", "exposure_total",
                      share("e30").alias("par30"), share("e60").alias("par60"), share("e90").alias("par90"))


def lifecycle_milestones(book: Book) -> DataFrame:
    h = book.contract_status_historical
    s = F.col("snapshot_date")
    return h.groupBy("contract_id").agg(
        F.min(s).alias("first_snapshot"),
        F.min(F.when(F.col("system_status") == "locked", s)).alias("first_locked"),
        F.min(F.when(F.col("system_status") == "completed", s)).alias("first_completed"),
        F.min(F.when(F.col("contract_status") == "lost", s)).alias("first_lost"),
        F.min(F.when(F.col("contract_status") == "owner", s)).alias("first_owner"),
    )


def first_arrears_time(book: Book) -> DataFrame:
    h = book.contract_status_historical
    per = h.groupBy("contract_id").agg(
        F.min("contract_start_date").alias("start"), F.min("deal_id").alias("deal_id"),
        F.min(F.when(F.col("days_overdue") >= 30, F.col("snapshot_date"))).alias("first_arrears"))
    return per.groupBy(month_key(F.col("start")).alias("cohort"), "deal_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("first_arrears").alias("reached"),
        F.avg(F.datediff("first_arrears", "start")).cast("double").alias("mean_days_to_arrears"))


def _with_previous(h: DataFrame) -> DataFrame:
    w = Window.partitionBy("contract_id").orderBy("snapshot_date")
    return (h.withColumn("prev_snapshot", F.lag("snapshot_date").over(w))
            .withColumn("prev_risk", F.lag("risk_category").over(w))
            .withColumn("prev_paid", F.lag("cycles_paid").over(w)))


def _with_history(book: Book, history: DataFrame) -> Book:
    """A view of ``book`` whose monthly history is ``history`` (for example a
    checkpointed copy that several reports read)."""
    clone = Book(book.sources, book.policy)
    clone.__dict__.update({k: v for k, v in book.__dict__.items() if k not in ("sources", "policy")})
    clone.__dict__["contract_status_historical"] = history
    return clone


def risk_migration_matrix(book: Book) -> DataFrame:
    h = _with_previous(book.contract_status_historical.select(
        "contract_id", "snapshot_date", "risk_category", "cycles_paid"))
    consecutive = F.col("prev_snapshot") == F.last_day(F.add_months(F.col("snapshot_date"), -1))
    from_cat = F.when(consecutive, F.col("prev_risk")).otherwise(F.lit("new"))
    return h.groupBy("snapshot_date", from_cat.alias("from_category"),
                     F.col("risk_category").alias("to_category")).agg(F.count(F.lit(1)).alias("contracts"))


def snapshot_consistency(book: Book) -> DataFrame:
    """History rows breaking a counting law, in one pass over the history:
    paid + unpaid != total ('count_sum'), or fewer paid cycles than at the
    contract's previous snapshot ('paid_decrease')."""
    h = _with_previous(book.contract_status_historical.select(
        "contract_id", "snapshot_date", "risk_category", "cycles_paid", "cycles_unpaid", "total_billing_cycles"))
    checks = F.array_compact(F.array(
        F.when(F.col("cycles_paid") + F.col("cycles_unpaid") != F.col("total_billing_cycles"), F.lit("count_sum")),
        F.when(F.col("cycles_paid") < F.col("prev_paid"), F.lit("paid_decrease")),
    ))
    return h.select(F.explode(checks).alias("check"), "contract_id", "snapshot_date")


def status_change_log(book: Book) -> DataFrame:
    """Runs of unchanged (system, business, risk) labels per contract
    (gaps and islands: a change flag, its running sum as run id)."""
    h = book.contract_status_historical.select(
        "contract_id", "snapshot_date", "system_status", "contract_status", "risk_category")
    w = Window.partitionBy("contract_id").orderBy("snapshot_date")
    labels = F.struct("system_status", "contract_status", "risk_category")
    changed = F.when(F.lag(labels).over(w).eqNullSafe(labels), 0).otherwise(1)
    runs = h.withColumn("chg", changed).withColumn("run", F.sum("chg").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_run = runs.groupBy("contract_id", "run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.min("system_status").alias("system_status"),
        F.min("contract_status").alias("contract_status"),
        F.min("risk_category").alias("risk_category"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("contract_id").orderBy("run"))
    return per_run.select(
        "contract_id", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
        "system_status", "contract_status", "risk_category")


# ---------------------------------------------------------------- contracts and customers

def contract_age_flags(book: Book, as_of: AsOf = None) -> DataFrame:
    t = as_of_column(as_of)
    reps = book.sources.reps.select(F.col("id").alias("rep_key"), "date_left")
    c = left_join_nullable(book.sources.contracts, reps, "rep_id", "rep_key")
    stored = normalise_label(F.col("contract_status"))
    left_flag = F.when(F.col("rep_key").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("date_left") <= t, F.lit(False)))
    return c.select(
        F.col("id").alias("contract_id"),
        F.datediff(t, F.col("contract_start")).alias("contract_age_days"),
        stored.alias("stored_status"),
        F.coalesce(stored == "repossessed", F.lit(False)).alias("is_repossessed"),
        left_flag.alias("rep_has_left"),
    )


def contract_end_audit(book: Book) -> DataFrame:
    c = book.stg_contracts.join(book.stg_deals, "deal_id", "inner")
    computed = F.date_add(F.col("start_date"), (F.col("deal_duration") * book.policy.cycle_days).cast("int"))
    return c.select("contract_id", F.col("end_date").alias("stored_end"), computed.alias("computed_end")).filter(
        F.col("stored_end").isNotNull() & F.col("computed_end").isNotNull()
        & (F.col("stored_end") != F.col("computed_end"))
    ).withColumn("diff_days", F.datediff("stored_end", "computed_end"))


def device_reuse(book: Book) -> DataFrame:
    c = book.sources.contracts
    return c.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.array_sort(F.collect_set("id")).alias("contract_ids"),
        F.min("contract_start").alias("first_start"),
        F.max("contract_start").alias("last_start"),
    ).filter(F.col("contracts") >= 2)


def region_mismatch(book: Book) -> DataFrame:
    c = book.sources.contracts.select(F.col("id").alias("contract_id"), "customer_id", "rep_id")
    cust = book.sources.customers.select(F.col("id").alias("customer_id"), F.col("region_id").alias("customer_region_id"))
    reps = book.sources.reps.select(F.col("id").alias("rep_id"), F.col("region_id").alias("rep_region_id"))
    j = c.join(cust, "customer_id", "inner").join(reps, "rep_id", "inner")
    return j.filter(F.col("customer_region_id") != F.col("rep_region_id")).select(
        "contract_id", "customer_region_id", "rep_region_id", F.col("rep_id").alias("sales_rep_id"))


def signup_to_contract_lag(book: Book) -> DataFrame:
    c = book.sources.contracts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contracts"), F.min("contract_start").alias("first_start"))
    cust = book.sources.customers.select(F.col("id").alias("customer_id"), "signup_date")
    return cust.join(c, "customer_id", "inner").select(
        "customer_id", "contracts", "first_start", F.datediff("first_start", "signup_date").alias("lag_days"))



# ---------------------------------------------------------------- listings, samples, identities

def history_listing(book: Book) -> DataFrame:
    """Monthly history, newest month first, then contract, numbered 1..n."""
    h = book.contract_status_historical.select(
        "snapshot_date", "contract_id", "cycles_paid", "days_overdue", "system_status", "contract_status",
        "risk_category")
    return listing.with_position(h, [F.desc("snapshot_date"), F.asc("contract_id")])


def stratified_audit_sample(book: Book, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Contracts picked per (plan, customer region) stratum for a field audit."""
    cust = book.sources.customers.select(F.col("id").alias("c_customer"), "region_id")
    c = left_join_nullable(book.sources.contracts.select(F.col("id").alias("contract_id"), "deal_id", "customer_id"),
                           cust, "customer_id", "c_customer")
    return sampling.stratified_sample(c.select("contract_id", "deal_id", "region_id"), "contract_id",
                                      ["deal_id", "region_id"], fraction, seed)


def customer_identity_clusters(book: Book) -> DataFrame:
    return identity.identity_clusters(book.sources.customers)


def risk_state_projection(book: Book, horizons: int = 12) -> DataFrame:
    """Risk-category mix projected ``horizons`` months ahead with the observed
    month-to-month transition matrix (a Markov chain).

    The transition counts and the starting mix are distributed aggregations;
    what reaches the driver is the 4x4 matrix and a 4-vector, which are
    bounded by the number of categories whatever the book's size.
    """
    cats = list(RISK_CATEGORIES)
    h = book.contract_status_historical.select(
        "contract_id", "snapshot_date", "risk_category", "cycles_paid").checkpoint()
    book = _with_history(book, h)
    moves = risk_migration_matrix(book).filter(F.col("from_category") != "new").groupBy(
        "from_category", "to_category").agg(F.sum("contracts").alias("n")).collect()
    last = h.agg(F.max("snapshot_date")).scalar()
    mix = h.filter(F.col("snapshot_date") == last).groupBy("risk_category").count().collect()
    idx = {c: i for i, c in enumerate(cats)}
    counts = [[0.0] * len(cats) for _ in cats]
    for r in moves:
        counts[idx[r.from_category]][idx[r.to_category]] += float(r.n)
    matrix = []
    for i, row in enumerate(counts):
        total = sum(row)
        matrix.append([x / total for x in row] if total else [1.0 if j == i else 0.0 for j in range(len(cats))])
    n = sum(r["count"] for r in mix)
    v = [0.0] * len(cats)
    for r in mix:
        v[idx[r.risk_category]] = r["count"] / n if n else 0.0
    rows = []
    for step in range(horizons + 1):
        rows += [(step, c, v[idx[c]]) for c in cats]
        v = [sum(v[i] * matrix[i][j] for i in range(len(cats))) for j in range(len(cats))]
    spark = h.sparkSession
    return spark.createDataFrame(rows, "horizon int, category string, share double")
