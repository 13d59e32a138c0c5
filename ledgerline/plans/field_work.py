"""Work lists for field staff: whom to call about arrears, and who takes over
the contracts of reps who left.

Ranks within a region come from one ordered listing of all rows, as a single
region can hold a large share of the book.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_of_column
from ledgerline.operators.allocation import contract_status_documented, cycle_cash_allocation
from ledgerline.operators.listing import with_position
from ledgerline.operators.payments import cash_rows
from ledgerline.plans.models import Book

AsOf = dt.date | str | None


def _numbered_by_region(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: 1..n within each ``region_id`` (NULL is one too)."""
    listed = with_position(rows, [F.col("region_id"), *order], "_place").checkpoint()
    first = listed.groupBy(F.col("region_id").alias("_region")).agg(F.min("_place").alias("_first"))
    # One row per region, a small fixed set.
    return listed.join(F.broadcast(first), F.col("region_id").eqNullSafe(F.col("_region"))).select(
        *rows.columns, (F.col("_place") - F.col("_first") + 1).cast("int").alias(name))


def collections_worklist(book: Book, as_of: AsOf = None, previous: AsOf = None) -> DataFrame:
    """Contracts locked and past their days of grace at ``as_of`` (today by
    default), with what they owe and whom to call. ``priority`` ranks a region's
    contracts by the amount due; ``alert`` marks those that became high-risk
    since ``previous``, the date of the last list (the day before by default)."""
    t = as_of_column(as_of)
    before = as_of_column(previous) if previous else F.date_sub(t, 1)
    cash, policy = cash_rows(book.sources.payments), book.policy
    cycles = cycle_cash_allocation(book.stg_contracts, book.stg_deals, cash, policy)
    late = contract_status_documented(cycles, book.stg_contracts, book.stg_deals, cash, as_of, policy).filter(
        (F.col("system_status") == "locked") & (F.col("days_overdue") > policy.grace_days))
    unpaid_before = F.col("paid_date").isNull() | (F.col("paid_date") > before)
    due = cycles.groupBy("contract_id").agg(
        F.sum(F.when(F.col("due_date") <= t, F.col("expected_amount"))).alias("due"),
        F.min(F.when(unpaid_before, F.col("due_date"))).alias("open_before"))
    high_before = F.coalesce(F.datediff(before, F.col("open_before")) >= policy.high_risk_from, F.lit(False))
    customers = book.stg_customers.select("customer_id", "customer_fullname", "phone_number", "region_id")
    rows = late.join(due, "contract_id").join(
        book.stg_contracts.select("contract_id", "customer_id", "sales_rep_id"), "contract_id",
    ).join(customers, "customer_id", "left").select(
        "contract_id", "customer_id", "customer_fullname", "phone_number", "region_id", "sales_rep_id", "days_overdue",
        "risk_category", (F.coalesce("due", F.lit(0)) - F.col("total_amount_paid")).cast("decimal(22,2)").alias("amount_due"),
        ((F.col("risk_category") == "high_risk") & ~high_before).alias("alert"))
    return _numbered_by_region(rows, [F.desc("amount_due"), F.asc("contract_id")], "priority")


def fill_levels(reps: DataFrame, waiting: DataFrame) -> DataFrame:
    """How many of a region's ``waiting`` contracts each rep takes so that the
    least loaded are raised to one level. ``reps``: (rep_id, region_id, load);
    ``waiting``: (region_id, n). Adds ``takes`` and ``taken_before``, the number
    taken by the region's reps before this one."""
    # Reps are staff: some hundred times fewer than contracts, so a region's fit one task.
    ranked = Window.partitionBy("region_id").orderBy("load", "rep_id")
    upto = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = reps.join(F.broadcast(waiting), "region_id").withColumn("place", F.row_number().over(ranked)).withColumn(
        "sum", F.sum("load").over(upto))
    # A rep gets contracts if raising everyone below to the rep's own load does not use them up.
    rows = rows.filter(F.col("place") * F.col("load") - F.col("sum") <= F.col("n"))
    region = Window.partitionBy("region_id")
    total, members = F.max(F.col("n") + F.col("sum")).over(region), F.max("place").over(region)
    rows = rows.withColumn("members", members).withColumn("total", total)
    level, extra = F.floor(F.col("total") / F.col("members")), F.col("total") % F.col("members")
    rows = rows.withColumn("takes", (level - F.col("load") + (F.col("place") <= extra).cast("long")).cast("long"))
    return rows.select("region_id", "rep_id", "takes", (F.sum("takes").over(upto) - F.col("takes")).alias("taken_before"))


def territory_reassignment(book: Book, as_of: AsOf = None) -> DataFrame:
    """Every open contract at ``as_of`` (by default the day the latest payment was loaded) whose rep has left or
    is unknown, with an employed rep of the customer's region to take it over. A
    region's least loaded reps take contracts until their numbers are level;
    without an employed rep or a region there is no new one."""
    as_of = as_of or book.sources.payments.agg(F.max("created_at").cast("date")).first()[0]
    t = as_of_column(as_of)
    employed = book.sources.reps.filter(F.col("date_left").isNull() | (F.col("date_left") > t)).select(
        F.col("id").alias("rep_id"), F.col("region_id").alias("rep_region"))
    active = book.contract_status_as_of(as_of).filter("contract_status = 'active'").select("contract_id")
    held = book.stg_contracts.select("contract_id", "customer_id", F.col("sales_rep_id").alias("old_rep_id")).join(
        active, "contract_id").join(employed, F.col("old_rep_id") == F.col("rep_id"), "left").checkpoint()
    loads = held.filter(F.col("rep_id").isNotNull()).groupBy("rep_id").agg(F.count(F.lit(1)).alias("load"))
    reps = employed.filter(F.col("rep_region").isNotNull()).join(loads, "rep_id", "left").select(
        "rep_id", F.col("rep_region").alias("region_id"), F.coalesce("load", F.lit(0)).alias("load"))
    orphans = _numbered_by_region(
        held.filter(F.col("rep_id").isNull()).join(book.stg_customers.select("customer_id", "region_id"), "customer_id", "left")
        .select("contract_id", "region_id", "old_rep_id"), [F.asc("contract_id")], "number")
    waiting = orphans.filter(F.col("region_id").isNotNull()).groupBy("region_id").agg(F.count(F.lit(1)).alias("n"))
    taken = fill_levels(reps, waiting).filter("takes > 0").select("region_id", F.col("rep_id").alias("new_rep_id"), F.explode(
        F.sequence((F.col("taken_before") + 1).cast("int"), (F.col("taken_before") + F.col("takes")).cast("int"))).alias("number"))
    return orphans.join(taken, ["region_id", "number"], "left").select("contract_id", "region_id", "old_rep_id", "new_rep_id")
