import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans.models import Book
from portfolio import build, d, money

AS_OF = dt.date(2024, 4, 30)


def log_rows(book):
    rows = book.payment_log.orderBy("contract_id", "payment_rank").collect()
    return [(r.contract_id, r.payment_date, r.paid_months, r.total_paid, r.paid_diff, r.payment_rank) for r in rows]


def test_payment_log(spark):
    rows = log_rows(Book(build(spark)))
    expected = [("K1", d("01-01"), 1, money(300), 1, 1), ("K1", d("02-05"), 2, money(400), 1, 2),
                ("K1", d("03-07"), 3, money(500), 1, 3), ("K2", d("01-01"), 1, money(300), 1, 1)]
    expected += [("K2", d("01-31"), 5, money(700), 4, r) for r in range(2, 6)]
    expected += [("K3", d("01-10"), 1, money(300), 3, r) for r in range(1, 4)]
    expected += [("K6", d("03-10"), 13, money(1500), 13, r) for r in range(1, 14)]
    assert rows == expected


def test_billing_fact(spark):
    fct = Book(build(spark)).fct_billing_cycle
    assert fct.count() == 61
    k1 = {r.cycle_number: r for r in fct.filter("contract_id = 'K1'").collect()}
    assert [k1[c].payment_timing for c in (1, 2, 3, 4)] == ["on-time", "grace_period", "late", "late"]
    assert k1[2].due_date == d("01-31") and k1[12].due_date == d("11-26")
    assert k1[1].contract_end_date == dt.datetime(2024, 12, 26)
    k2 = {r.cycle_number: r.amount_paid for r in fct.filter("contract_id = 'K2'").collect()}
    assert k2[1] == money(100) and all(k2[c] == money(400) for c in range(2, 6))
    assert fct.filter("contract_id = 'K6' and payment_date is not null").count() == 12


CURRENT = {
    # paid, unpaid, amount, outstanding, ontime, late, last_due, last_pay, next_due, overdue, labels
    "K1": (3, 9, 300, 1100, 1, 11, d("03-01"), d("03-07"), d("03-31"), 30, "locked", "active", "medium_risk"),
    "K2": (5, 7, 300, 1100, 5, 7, d("04-30"), d("01-31"), d("05-30"), -30, "enabled", "active", "good_standing"),
    "K3": (3, 9, 300, 1100, 2, 10, d("03-01"), d("01-10"), d("03-31"), 30, "locked", "active", "medium_risk"),
    "K4": (0, 12, None, None, 0, 12, None, None, d("01-31"), 90, "locked", "lost", "high_risk"),
    "K5": (0, 1, None, None, 0, 1, None, None, d("01-15"), 106, "completed", "lost", "high_risk"),
    "K6": (12, 0, 300, 1100, 12, 0, d("02-03", 2025), d("03-10"), None, 0, "completed", "active", "good_standing"),
}


def _m(x):
    return None if x is None else money(x)


def test_current_status(spark):
    rows = {r.contract_id: r for r in Book(build(spark)).contract_status_current(AS_OF).collect()}
    assert set(rows) == set(CURRENT)
    for k, e in CURRENT.items():
        r = rows[k]
        got = (r.cycles_paid, r.cycles_unpaid, r.total_amount_paid, r.total_amount_outstanding, r.ontime_payments,
               r.late_payments, r.last_due_date, r.last_payment_date, r.next_due_date, r.days_overdue,
               r.system_status, r.contract_status, r.risk_category)
        assert got == (e[0], e[1], _m(e[2]), _m(e[3])) + e[4:], k


HISTORY = [
    ("K1", "01-31", 1, 300, 1100, 1, 0, "01-01", "01-01", "01-31", 0, "locked", "active", "good_standing"),
    ("K1", "02-29", 2, 400, 1000, 1, 1, "01-01", "02-05", "03-01", -1, "enabled", "active", "good_standing"),
    ("K1", "03-31", 3, 500, 900, 1, 2, "01-01", "03-07", "03-31", 0, "locked", "active", "good_standing"),
    ("K2", "01-31", 5, 700, 700, 5, 0, "01-01", "01-31", "05-30", -120, "enabled", "active", "good_standing"),
    ("K2", "02-29", 5, 700, 700, 5, 0, "01-01", "01-31", "05-30", -91, "enabled", "active", "good_standing"),
    ("K2", "03-31", 5, 700, 700, 5, 0, "01-01", "01-31", "05-30", -60, "enabled", "active", "good_standing"),
    # K3's three credits on 01-10 pay cycles 1-3, so cycle 4 (03-31) is next due.
    ("K3", "01-31", 3, 300, 1100, 2, 1, "01-01", "01-10", "03-31", -60, "enabled", "active", "good_standing"),
    ("K3", "02-29", 3, 300, 1100, 2, 1, "01-01", "01-10", "03-31", -31, "enabled", "active", "good_standing"),
    ("K3", "03-31", 3, 300, 1100, 2, 1, "01-01", "01-10", "03-31", 0, "locked", "active", "good_standing"),
    ("K4", "01-31", 0, None, None, 0, 0, None, None, "01-31", 0, "locked", "active", "good_standing"),
    ("K4", "02-29", 0, None, None, 0, 0, None, None, "01-31", 29, "locked", "active", "low_risk"),
    ("K4", "03-31", 0, None, None, 0, 0, None, None, "01-31", 60, "locked", "active", "medium_risk"),
    ("K5", "01-31", 0, None, None, 0, 0, None, None, "01-15", 16, "completed", "owner", "low_risk"),
    ("K5", "02-29", 0, None, None, 0, 0, None, None, "01-15", 45, "completed", "owner", "medium_risk"),
    ("K5", "03-31", 0, None, None, 0, 0, None, None, "01-15", 76, "completed", "owner", "high_risk"),
    ("K6", "03-31", 12, 1500, -100, 12, 0, "03-10", "03-10", None, 0, "completed", "active", "good_standing"),
]


def test_history(spark):
    h = Book(build(spark)).contract_status_historical
    rows = {(r.contract_id, r.snapshot_date): r for r in h.collect()}
    assert len(rows) == len(HISTORY) == h.count()
    for e in HISTORY:
        r = rows[(e[0], d(e[1]))]
        dd = [None if x is None else d(x) for x in e[7:10]]
        got = (r.cycles_paid, r.total_amount_paid, r.total_amount_outstanding, r.ontime_payments, r.late_payments,
               r.last_due_date, r.last_payment_date, r.next_due_date, r.days_overdue, r.system_status,
               r.contract_status, r.risk_category)
        assert got == (e[2], _m(e[3]), _m(e[4]), e[5], e[6], *dd, e[10], e[11], e[12], e[13]), e[:2]
    first = rows[("K1", d("01-31"))]
    assert first.historical_status_key == "31b427b6a6062c60d6bdf0256cb4084e"
    assert first.snapshot_month_key == "2024-01"


def test_acquisition_and_dimension(spark):
    book = Book(build(spark))
    acq = {r.contract_id: r for r in book.contract_acq.collect()}
    assert acq["K5"].commission_amount == Decimal("61") and acq["K1"].commission_amount == Decimal("53")
    assert acq["K1"].commission_rate == Decimal("0.175") and acq["K1"].region_id == 2
    dim = {r.contract_id: r for r in book.dim_contracts.collect()}
    assert dim["K1"].region_id == 1 and dim["K1"].customer_fullname == "Mary-Jane O'Neil"
    assert dim["K1"].sales_rep_fullname == "Sam Lee" and dim["K1"].contract_start_month_key == "2024-01"


def test_undated_payment_and_refund_change_nothing(spark):
    from portfolio import PAYMENTS
    base = log_rows(Book(build(spark)))
    extra = PAYMENTS + [("K1", 100, None, 2, "settled"), ("K1", -100, "03-20", 2, "reversed")]
    assert log_rows(Book(build(spark, payments=extra))) == base


def test_payment_tagged_with_other_plan_moves_totals_only(spark):
    from portfolio import PAYMENTS
    extra = PAYMENTS + [("K1", 40, "01-15", 1, "settled")]
    rows = [r for r in log_rows(Book(build(spark, payments=extra))) if r[0] == "K1"]
    assert [(r[2], r[3]) for r in rows] == [(1, money(300)), (2, money(440)), (3, money(540))]


def test_risk_edges_and_ownership(spark):
    book = Book(build(spark))

    def label(k, when, col):
        return book.contract_status_current(when).filter(F.col("contract_id") == k).first()[col]

    assert label("K1", d("04-05"), "risk_category") == "good_standing"
    assert label("K1", d("04-06"), "risk_category") == "low_risk"
    assert label("K4", d("04-01"), "contract_status") == "active"
    assert label("K4", d("04-01"), "risk_category") == "high_risk"
    assert label("K6", d("03-04", 2025), "contract_status") == "active"
    assert label("K6", d("03-05", 2025), "contract_status") == "owner"
    assert label("K1", d("01-15"), "cycles_paid") == 3


def test_null_start_and_zero_duration(spark):
    from portfolio import CONTRACTS, DEALS
    contracts = dict(CONTRACTS, K4=(2, None))
    book = Book(build(spark, contracts=contracts))
    k4 = book.contract_status_current(AS_OF).filter("contract_id = 'K4'").first()
    assert (k4.system_status, k4.contract_status, k4.risk_category, k4.days_overdue) == (
        "unknown", "active", "good_standing", 0)
    assert book.contract_status_historical.filter("contract_id = 'K4'").count() == 0
    deals = [DEALS[0][:5] + (0,) + DEALS[0][6:], DEALS[1]]
    book = Book(build(spark, deals=deals))
    assert book.fct_billing_cycle.filter("contract_id = 'K5'").count() == 0
    assert book.contract_acq.filter("contract_id = 'K5'").count() == 1


def test_empty_book_keeps_schemas(spark):
    book = Book(build(spark, payments=[], contracts={}))
    for model in (book.payment_log, book.fct_billing_cycle, book.contract_status_current(AS_OF),
                  book.contract_status_historical, book.contract_acq, book.dim_contracts):
        assert model.count() == 0 and len(model.columns) > 0
