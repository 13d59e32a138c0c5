"""Behaviour segments on hand-built payers, and forecast invariants."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import behaviour
from ledgerline.plans.models import Book
from portfolio import build

AS_OF = dt.date(2024, 4, 30)


def _every(days, start, amount, contract, until=AS_OF):
    d, out = start, []
    while d <= until:
        out.append((contract, amount, f"{d.month:02d}-{d.day:02d}", 2, "settled"))
        d += dt.timedelta(days=days)
    return out


def test_segments(spark):
    payments = (
        _every(30, dt.date(2024, 1, 1), 100, "K1")          # monthly amounts: regular
        + _every(7, dt.date(2024, 1, 1), 30, "K2")          # weekly small amounts
        + [("K3", 300, "01-01", 2, "settled"), ("K3", 600, "03-01", 2, "settled"),
           ("K3", 500, "04-20", 2, "settled")]              # large irregular lumps
        + [("K6", 300, "01-01", 2, "settled")]              # silent since January
        + [("K5", 1210, "01-15", 1, "settled")]
    )
    seg = {r.contract_id: r for r in behaviour.repayment_behaviour_segments(
        Book(build(spark, payments=payments)), AS_OF).collect()}
    assert seg["K1"].segment == "regular" and seg["K1"].median_gap_days == 30
    assert seg["K2"].segment == "weekly_small" and seg["K2"].median_gap_days == 7
    assert seg["K3"].segment == "lumpy"
    assert seg["K4"].segment == "stopped" and seg["K4"].payment_days == 0
    assert seg["K6"].segment == "stopped"
    assert "K5" not in seg  # outright purchases have no monthly amount


def test_forecast_invariants(spark, data_dir):
    book = Book.read(spark, os.path.join(data_dir, "sf0.001"))
    as_of = dt.date(2024, 6, 30)
    f = behaviour.collections_forecast(book, as_of).collect()
    assert f and all(0 <= r.forecast_amount <= r.scheduled_amount for r in f)
    live = book.contract_status_current(as_of).filter("contract_status != 'lost'").select("contract_id")
    due = book.fct_billing_cycle.filter(
        F.col("payment_date").isNull() & (F.col("due_date") > F.lit(as_of))
        & (F.col("due_date") <= F.lit(dt.date(2024, 12, 31)))).join(live, "contract_id", "left_semi")
    assert sum(r.cycles_due for r in f) == due.count()
    assert {r.month for r in f} <= {f"2024-{m:02d}" for m in range(7, 13)}
