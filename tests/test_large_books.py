"""How the jobs keep memory and disk in bounds on large books."""

import os

from pyspark.sql import functions as F

from ledgerline.operators import billing, status
from ledgerline.plans import reports
from ledgerline.plans.models import Book
from ledgerline.sources import merged
from ledgerline.streaming import ledger_state
from portfolio import build


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_follows_from_one_order_of_days(spark):
    # Made-up payments; the third is a refund that lowers the level, which the fourth reaches again.
    payments = [("K1", 300, "01-01", 2, "settled"), ("K1", 200, "01-02", 2, "settled"), ("K1", -100, "01-03", 2, "settled"),
                ("K1", 100, "01-04", 2, "settled"), ("K1", 100, "01-05", 2, "settled")]
    book = Book(build(spark, payments=payments))
    found = book.milestones.orderBy("payment_date").select("paid_months", "paid_diff", F.col("actual_paid_amount").cast("int")).collect()
    assert [tuple(r) for r in found] == [(1, 1, 300), (3, 2, 200), (2, -1, -100), (4, 2, 200)]
    assert [r[0] for r in book.payment_log.orderBy("payment_rank").select("paid_months").collect()] == [1, 3, 3, 4, 4]
    assert "SortAggregate" not in plan(book.payment_log)


def test_long_lists_of_replaced_keys_stay_off_the_driver(spark, tmp_path):
    table = lambda n: spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), F.lit(n).alias("value"))
    for name, n, broadcast in (("few", 100, True), ("many", 40_000, False)):
        path = str(tmp_path / name)
        merged.rewrite(table(n), path)
        merged.replace_rows(table(n), path, table(n).select("id"))
        assert ("BroadcastHashJoin" in plan(merged.read(spark, path))) == broadcast
        assert merged.read(spark, path).count() == n


def test_ledger_is_dealt_into_small_tasks(spark):
    """No task sums payments before they are dealt, and both shuffles keep the session's number of partitions."""
    text = plan(Book(build(spark)).milestones)
    dealt = [line for line in text.splitlines() if "Exchange" in line and "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 2 and all("hashpartitioning(contract_id" in line for line in dealt)
    assert "partial_sum" not in text[text.index(dealt[1]) + len(dealt[1]):]


def test_billing_fact_shuffles_contracts_but_not_their_cycles(spark):
    option = "spark.sql.requireAllClusterKeysForCoPartition"
    usual = spark.conf.get(option)
    spark.conf.set(option, "true")  # Spark's own default
    try:
        book = Book(build(spark))
        fact = billing.fct_billing_cycle(book.stg_contracts, F.broadcast(book.stg_deals), book.payment_log)
        exchanges = [line for line in plan(status.contract_progress(fact)).splitlines() if "hashpartitioning" in line]
    finally:
        spark.conf.set(option, usual)
    assert exchanges and not any("cycle_number" in line or "payment_rank" in line for line in exchanges)


def test_streamed_cash_is_dealt_before_it_is_summed(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(ledger_state, "replace_batch", lambda df, *_: stored.append(df))
    touched = ledger_state._store_deltas(build(spark).payments, 0, "unused")
    assert sorted(r[0] for r in touched.collect()) == ["K1", "K2", "K3", "K5", "K6"]
    text = plan(stored[0])
    assert text.index("partial_sum") < text.index("Exchange")  # plans are printed from the last step to the first


def test_expected_progress_deals_payments_into_small_tasks(spark):
    text = plan(reports.payment_expected_progress(Book(build(spark))))
    assert text.index("partial_sum") < text.rindex("REPARTITION_BY_NUM")
    assert text.count("REPARTITION_BY_NUM") >= 3
