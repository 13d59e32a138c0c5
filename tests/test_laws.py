"""Laws the reports must obey on the shared test tables."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs, reports
from ledgerline.plans.models import Book


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_and_classification_cover_every_row(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    book = Book.read(spark, base)
    n = book.sources.payments.count()
    assert jobs.payment_validation(spark, base).agg(F.sum("rows")).first()[0] == n
    assert reports.unallocated_payments(book).agg(F.sum("rows")).first()[0] == n


def test_projection_and_migration_laws(spark, data_dir):
    book = Book.read(spark, os.path.join(data_dir, "sf0.001"))
    shares = reports.risk_state_projection(book).groupBy("horizon").agg(F.sum("share").alias("s")).collect()
    assert len(shares) == 13 and all(abs(r.s - 1.0) < 1e-9 for r in shares)
    moves = reports.risk_migration_matrix(book).groupBy("snapshot_date").agg(F.sum("contracts").alias("m"))
    rows = book.contract_status_historical.groupBy("snapshot_date").count()
    assert moves.join(rows, "snapshot_date").filter(F.col("m") != F.col("count")).count() == 0
    assert reports.snapshot_consistency(book).count() == 0


def test_history_equals_the_scorecard_at_each_month_end(spark, data_dir):
    book = Book.read(spark, os.path.join(data_dir, "odd"))
    history = book.contract_status_historical.checkpoint()
    for day in ("2023-02-28", "2024-06-30"):
        then = book.contract_status_as_of(day)
        columns = [c for c in then.columns if c != "as_of_date"]
        month = history.filter(history.snapshot_date == day)
        assert month.count() > 0
        assert sorted(map(str, month.select(*columns).collect())) == sorted(map(str, then.select(*columns).collect()))
