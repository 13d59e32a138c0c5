"""Work lists, reassignment, seasonality, lifetime value, published views and change-log merges."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerline.plans import field_work, reports
from ledgerline.plans.models import Book
from portfolio import build


def test_worklist_of_the_worked_portfolio(spark):
    rows = field_work.collections_worklist(Book(build(spark)), "2024-05-15", "2024-05-01").orderBy("priority").collect()
    assert [(r.priority, r.contract_id, r.amount_due, r.days_overdue, r.alert) for r in rows] == [
        (1, "K4", Decimal(600), 105, False), (2, "K6", Decimal(500), 66, True), (3, "K3", Decimal(400), 105, False),
        (4, "K1", Decimal(200), 45, False)]
    assert {(r.customer_fullname, r.region_id) for r in rows} == {("Mary-Jane O'Neil", 1)}


def test_levels_match_giving_each_contract_to_the_least_loaded(spark):
    rng, reps, waiting = random.Random(3), [], []
    for region in range(30):
        reps += [(f"R{region}-{i}", region, rng.randrange(12)) for i in range(rng.randrange(1, 8))]
        waiting.append((region, rng.randrange(1, 60)))
    got = {r.rep_id: r for r in field_work.fill_levels(
        spark.createDataFrame(reps, "rep_id string, region_id long, load long"),
        spark.createDataFrame(waiting, "region_id long, n long")).collect()}
    for region, n in waiting:
        loads = {r: load for r, at, load in reps if at == region}
        after = sorted(load + (got[r].takes if r in got else 0) for r, load in loads.items())
        for _ in range(n):
            loads[min(loads, key=loads.get)] += 1
        assert after == sorted(loads.values())


def test_reassignment_levels_every_region(spark, data_dir):
    book, day = Book.read(spark, os.path.join(data_dir, "sf0.01")), dt.date(2024, 6, 30)
    moved = {r.contract_id: r for r in field_work.territory_reassignment(book, day).collect()}
    region = {r.id: r.region_id for r in book.sources.reps.filter(F.col("date_left").isNull() | (F.col("date_left") > day)).collect()}
    held = book.contract_status_as_of(day).filter("contract_status = 'active'").select("contract_id").join(
        book.stg_contracts, "contract_id").collect()
    assert moved and set(moved) == {r.contract_id for r in held if r.sales_rep_id not in region}
    loads = defaultdict(int)
    for r in held:
        loads[r.sales_rep_id if r.sales_rep_id in region else moved[r.contract_id].new_rep_id] += 1
    for r in moved.values():
        same = [rep for rep, at in region.items() if at is not None and at == r.region_id]
        assert (r.new_rep_id in same) if same else r.new_rep_id is None
        assert all(loads[r.new_rep_id] <= loads[rep] + 1 for rep in same)


def test_reassignment_is_as_of_the_latest_load_by_default(spark, data_dir):
    book = Book.read(spark, os.path.join(data_dir, "sf0.01"))
    assert field_work.territory_reassignment(book).count() > 0


def test_seasonality_matches_brute_force(spark, data_dir):
    book, day = Book.read(spark, os.path.join(data_dir, "sf0.01")), dt.date(2024, 9, 4)
    where = {r.contract_id: r.region_id for r in book.dim_contracts.select("contract_id", "region_id").collect()}
    months = defaultdict(list)
    for r in book.fct_billing_cycle.filter("deal_id = 2 and due_date < '2024-08-01'").select(
            "contract_id", "due_date", "payment_date", "payment_timing").collect():
        months[where[r.contract_id], r.due_date.year * 12 + r.due_date.month - 1].append(
            r.payment_date is not None and r.payment_timing != "late")
    share = {k: sum(v) / len(v) for k, v in months.items()}
    ratios = defaultdict(list)
    for region, m in share:
        around = [share.get((region, m + i)) for i in range(-6, 7)]
        if None not in around and (trend := (sum(around[1:-1]) + (around[0] + around[-1]) / 2) / 12) > 0:
            ratios[region, m % 12 + 1].append(share[region, m] / trend)
    means = {k: sum(v) / len(v) for k, v in ratios.items()}
    # August ended four days before this date, so its grace days are not over and it does not count.
    got = {(r.region_id, r.calendar_month): r for r in reports.payment_seasonality(book, day).collect()}
    assert got.keys() == means.keys()
    for (region, month), r in got.items():
        level = [v for (at, _), v in means.items() if at == region]
        assert r.years == len(ratios[region, month])
        assert abs(r.seasonal_index - means[region, month] / (sum(level) / len(level))) < 1e-9
