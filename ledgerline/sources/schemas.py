"""Declared schemas of the six raw source tables.

Money is decimal(12,2), dates are dates and load times are timestamps without
a zone. Region and plan ids are bigint. Reading with these schemas (instead of
inferring) keeps every model's types stable whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "regions": T.StructType([
        _f("id", T.LongType()),
        _f("region_name", T.StringType()),
        _f("created_at", T.TimestampNTZType()),
    ]),
    "deals": T.StructType([
        _f("deal_id", T.LongType()),
        _f("plan_type", T.StringType()),
        _f("signup_amount", MONEY),
        _f("total_cost", MONEY),
        _f("monthly_payment", MONEY),
        _f("duration_months", T.IntegerType()),
        _f("warranty_period_months", T.IntegerType()),
        _f("created_at", T.TimestampNTZType()),
    ]),
    "reps": T.StructType([
        _f("id", T.StringType()),
        _f("first_name", T.StringType()),
        _f("last_name", T.StringType()),
        _f("gender", T.StringType()),
        _f("grade", T.StringType()),
        _f("email", T.StringType()),
        _f("phone_number", T.StringType()),
        _f("region_id", T.LongType()),
        _f("date_joined", T.DateType()),
        _f("date_left", T.DateType()),
        _f("exit_reason", T.StringType()),
        _f("created_at", T.TimestampNTZType()),
    ]),
    "customers": T.StructType([
        _f("id", T.StringType()),
        _f("first_name", T.StringType()),
        _f("last_name", T.StringType()),
        _f("email", T.StringType()),
        _f("phone_number", T.StringType()),
        _f("gender", T.StringType()),
        _f("address", T.StringType()),
        _f("region_id", T.LongType()),
        _f("rep_id", T.StringType()),
        _f("signup_date", T.DateType()),
        _f("created_at", T.TimestampNTZType()),
    ]),
    "contracts": T.StructType([
        _f("id", T.StringType()),
        _f("customer_id", T.StringType()),
        _f("rep_id", T.StringType()),
        _f("deal_id", T.LongType()),
        _f("contract_start", T.DateType()),
        _f("contract_end", T.DateType()),
        _f("contract_status", T.StringType()),
        _f("system_id", T.StringType()),
        _f("created_at", T.TimestampNTZType()),
    ]),
    "payments": T.StructType([
        _f("id", T.StringType()),
        _f("contract_id", T.StringType()),
        _f("deal_id", T.LongType()),
        _f("amount", MONEY),
        _f("payment_date", T.DateType()),
        _f("payment_method", T.StringType()),
        _f("payment_status", T.StringType()),
        _f("rep_id", T.StringType()),
        _f("last_payment_date", T.DateType()),
        _f("next_payment_date", T.DateType()),
        _f("created_at", T.TimestampNTZType()),
    ]),
}

SOURCE_NAMES = ("regions", "reps", "customers", "deals", "contracts", "payments")

# Columns the schema requires besides each table's first (key) column.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "regions": ("region_name",),
    "reps": ("first_name", "last_name", "gender", "exit_reason"),
    "customers": ("first_name", "last_name"),
    "deals": ("monthly_payment",),
    "contracts": ("system_id",),
    "payments": ("amount",),
}

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("reps", "region_id", "regions", "id"),
    ("customers", "region_id", "regions", "id"),
    ("customers", "rep_id", "reps", "id"),
    ("contracts", "customer_id", "customers", "id"),
    ("contracts", "rep_id", "reps", "id"),
    ("contracts", "deal_id", "deals", "deal_id"),
    ("payments", "contract_id", "contracts", "id"),
    ("payments", "deal_id", "deals", "deal_id"),
    ("payments", "rep_id", "reps", "id"),
)

# Columns declared unique apart from the keys.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (("reps", "email"), ("customers", "email"))


def key_column(table: str) -> str:
    return SOURCE_SCHEMAS[table].fields[0].name
