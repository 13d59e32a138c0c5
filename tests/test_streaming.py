"""Streams over hand-built landing files: late rows dated in the past, re-sent
ids and a restart must end where the batch jobs end."""

import datetime as dt
import tempfile
from decimal import Decimal
from ledgerline.plans.models import Book
from ledgerline.sources.schemas import SOURCE_SCHEMAS
from ledgerline.streaming import  ledger_state
from portfolio import build


def _row(pid, contract, amount, day, status="settled", loaded=(2024, 5, 1)):
    return (pid, contract, 2, Decimal(amount), dt.date(2024, *day), "cash", status, "R1", None, None,
            dt.datetime(*loaded))


# Arrival order differs from date order: a backdated payment for K1 lands
# last, P2 is re-sent with another status, and P9 is delivered twice.
WAVES = [
    [_row("P1", "K1", "300.00", (1, 1)), _row("P2", "K2", "300.00", (1, 1)), _row("P9", "K3", "50.00", (1, 1))],
    [_row("P3", "K1", "100.00", (3, 7)), _row("P2", "K2", "300.00", (1, 1), "failed", (2024, 6, 1)),
     _row("P9", "K3", "50.00", (1, 1))],
    [_row("P4", "K1", "100.00", (2, 5), loaded=(2024, 7, 1)), _row("P5", "K3", "250.00", (1, 10))],
]


def _land(spark, landing, wave, i):
    spark.createDataFrame(wave, SOURCE_SCHEMAS["payments"]).coalesce(1).write.parquet(f"{landing}/wave={i}")


def test_status_follows_the_date_and_emits_locks_for_due_dates_that_pass(spark, tmp_path):
    book, landing, out = Book(build(spark, payments=[])), f"{tmp_path}/landing", f"{tmp_path}/status"
    _land(spark, landing, WAVES[0], 0)
    start = lambda day: ledger_state.stream_current_status(spark, f"{landing}/wave=*", out, book, day)
    rows = spark.createDataFrame(WAVES[0], SOURCE_SCHEMAS["payments"])
    full = Book(type(book.sources)(**{**book.sources.as_dict(), "payments": rows}))
    for day in ("2024-01-20", "2024-02-05", "2024-08-30"):  # no new payments after the first start
        assert sorted(map(str, start(day).collect())) == sorted(map(str, full.contract_status_current(day).collect()))
    events = [(str(r.as_of), r.event) for r in ledger_state.lock_events(spark, out).filter("contract_id = 'K1'").collect()]
    # Locked from its start until the setup payment arrives; its second cycle falls due on 2024-01-31.
    assert sorted(events) == [("2024-01-20", "lock"), ("2024-01-20", "unlock"), ("2024-02-05", "lock")]
