"""A small hand-built book whose expected outputs were worked out by hand.

Six contracts for one customer and one rep exercise timing grades,
same-day and advance payments, a negative first level, a contract that
never pays, an outright purchase and an overpayment. The people and ids are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerline.sources.schemas import SOURCE_SCHEMAS
from ledgerline.sources.tables import Sources

LOAD = dt.datetime(2024, 1, 1)


def d(md: str, year: int = 2024) -> dt.date:
    m, day = md.split("-")
    return dt.date(year, int(m), int(day))


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


DEALS = [
    (1, "One-Time Purchase", money(1210), money(1210), money(0), 1, 24, LOAD),
    (2, "Subscription Plan", money(300), money(1400), money(100), 12, 24, LOAD),
]

CONTRACTS = {
    "K1": (2, "01-01"), "K2": (2, "01-01"), "K3": (2, "01-01"),
    "K4": (2, "01-31"), "K5": (1, "01-15"), "K6": (2, "03-10"),
}

# (contract, amount, date, deal tag, status)
PAYMENTS = [
    ("K1", 300, "01-01", 2, "settled"), ("K1", 100, "02-05", 2, "settled"), ("K1", 100, "03-07", 2, "settled"),
    ("K2", 200, "01-01", 2, "settled"), ("K2", 100, "01-01", 2, "settled"), ("K2", 50, "01-20", 2, "settled"),
    ("K2", 350, "01-31", 2, "settled"),
    ("K3", 50, "01-01", 2, "settled"), ("K3", 250, "01-10", 2, "settled"),
    ("K5", 1210, "01-15", 1, "settled"),
    ("K6", 1500, "03-10", 2, "failed"),
]


def build(spark: SparkSession, payments=None, contracts=None, deals=None) -> Sources:
    payments = PAYMENTS if payments is None else payments
    contracts = CONTRACTS if contracts is None else contracts
    deals = DEALS if deals is None else deals
    regions = [(1, "North", LOAD), (2, "South", LOAD)]
    reps = [("R1", "sam", "LEE", "M", "A", "sam@example.test", None, 2, d("01-01", 2022), None, "n/a", LOAD)]
    customers = [("C1", "mary-jane", "o'NEIL", None, None, "F", None, 1, "R1", d("01-01", 2023), LOAD)]
    contract_rows = [
        (k, "C1", "R1", deal, (d(start) if start else None), None, "active", f"S-{k}", LOAD)
        for k, (deal, start) in contracts.items()
    ]
    payment_rows = [
        (f"P{i}", k, tag, money(a), (d(day) if day else None), "cash", status, "R1", None, None, LOAD)
        for i, (k, a, day, tag, status) in enumerate(payments)
    ]
    frames = {
        "regions": regions, "reps": reps, "customers": customers, "deals": deals,
        "contracts": contract_rows, "payments": payment_rows,
    }
    return Sources(**{n: spark.createDataFrame(rows, SOURCE_SCHEMAS[n]) for n, rows in frames.items()})
