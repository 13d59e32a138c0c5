"""Runnable jobs: each reads a book's source tables from a folder and returns
one result DataFrame.

Every job takes ``(spark, source_dir)``; jobs that report at a date also take
``as_of`` (today when omitted). They are thin: the work lives in the
operators and reports, composed through ``Book``.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import payments, quality
from ledgerline.plans import behaviour, checks, field_work, incremental, lifetime_value, refresh, reports, risk_model, views
from ledgerline.sources import load, store
from ledgerline.plans.models import Book

AsOf = dt.date | str | None
log = logging.getLogger(__name__)


def stg_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).stg_regions


def stg_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).stg_reps


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).stg_customers


def stg_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).stg_deals


def stg_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).stg_contracts


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).stg_payments


def payment_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).payment_log


def fct_billing_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).fct_billing_cycle


def contract_status_current(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return Book.read(spark, source_dir).contract_status_current(as_of)


def contract_status_historical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the monthly history, store it partitioned by snapshot month (a
    reader of one month then scans one folder) and return the stored table."""
    history = Book.read(spark, source_dir).contract_status_historical
    root = store.warehouse_root(spark, source_dir)
    version = store.publish_table(history, store.table_path(root, "contract_status_historical", "analytics"),
                                  ["snapshot_month_key"])
    return spark.read.schema(history.schema).parquet(version).select(*history.columns)


def contract_acq(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).contract_acq


def dim_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Book.read(spark, source_dir).dim_contracts


# ---------------------------------------------------------------- reports

def payment_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_dedup(Book.read(spark, source_dir))


def collections_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.collections_monthly(Book.read(spark, source_dir))


def approx_distinct_payers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_payers_monthly(Book.read(spark, source_dir))


def top_contracts_by_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_contracts_by_payments(Book.read(spark, source_dir))


def unallocated_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unallocated_payments(Book.read(spark, source_dir))


def payment_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every delivered payment row: valid rows go to a clean
    payments table, the others with their reason to a quarantine table;
    returns the number of rows per reason."""
    book = Book.read(spark, source_dir)
    root = store.warehouse_root(spark, source_dir)
    rows = reports.payment_validation_rows(book).checkpoint()
    valid = rows.filter("reason = 'valid'")
    store.publish_table(payments.expand_copies(valid).drop("reason"),
                        store.table_path(root, "payments_clean", "staging"))
    store.publish_table(payments.expand_copies(rows.filter("reason != 'valid'")),
                        store.table_path(root, "payments_quarantine", "staging"))
    return rows.groupBy("reason").agg(F.sum("copies").cast("long").alias("rows"))


def payment_log_settled_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_log_settled_only(Book.read(spark, source_dir))


def payment_cash_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_cash_deltas(Book.read(spark, source_dir))


def payment_expected_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_expected_progress(Book.read(spark, source_dir))


def overpayment_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overpayment_credits(Book.read(spark, source_dir))


def cash_vs_credit_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cash_vs_credit_reconciliation(Book.read(spark, source_dir))


def cycle_cash_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cycle_cash_allocation(Book.read(spark, source_dir))


def rep_incentive_cycles_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rep_incentive_cycles_monthly(Book.read(spark, source_dir))


def payment_timing_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_timing_distribution(Book.read(spark, source_dir))


def approx_payment_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_payment_delay_quantiles(Book.read(spark, source_dir))


def collection_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.collection_efficiency(Book.read(spark, source_dir))


def cohort_repayment_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cohort_repayment_curves(Book.read(spark, source_dir))


def portfolio_at_risk_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.portfolio_at_risk_monthly(Book.read(spark, source_dir))


def payment_seasonality(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.payment_seasonality(Book.read(spark, source_dir), as_of)


def lifecycle_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lifecycle_milestones(Book.read(spark, source_dir))


def first_arrears_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_arrears_time(Book.read(spark, source_dir))


def risk_migration_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_migration_matrix(Book.read(spark, source_dir))


def snapshot_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.snapshot_consistency(Book.read(spark, source_dir))


def status_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label runs from the monthly history, merged into the stored change
    log (periods close when labels change); returns the stored log."""
    root = store.warehouse_root(spark, source_dir)
    runs = reports.status_change_log(Book.read(spark, source_dir))
    return incremental.merge_change_log(spark, store.table_path(root, "status_change_log", "analytics"), runs)


def contract_end_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.contract_end_audit(Book.read(spark, source_dir))


def device_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.device_reuse(Book.read(spark, source_dir))


def region_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_mismatch(Book.read(spark, source_dir))


def signup_to_contract_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.signup_to_contract_lag(Book.read(spark, source_dir))


def contract_status_documented(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.contract_status_documented(Book.read(spark, source_dir), as_of)


def cycle_status_detail(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.cycle_status_detail(Book.read(spark, source_dir), as_of)


def expected_cashflow_schedule(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.expected_cashflow_schedule(Book.read(spark, source_dir), as_of)


def arrears_aging(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.arrears_aging(Book.read(spark, source_dir), as_of)


def customer_exposure(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.customer_exposure(Book.read(spark, source_dir), as_of)


def region_portfolio_summary(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.region_portfolio_summary(Book.read(spark, source_dir), as_of)


def rep_departure_book(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.rep_departure_book(Book.read(spark, source_dir), as_of)


def rep_performance_monthly(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.rep_performance_monthly(Book.read(spark, source_dir), as_of)


def status_label_disagreement(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.status_label_disagreement(Book.read(spark, source_dir), as_of)


def contract_progress_metrics(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.contract_progress_metrics(Book.read(spark, source_dir), as_of)


def contract_age_flags(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.contract_age_flags(Book.read(spark, source_dir), as_of)


def contract_status_as_of(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return Book.read(spark, source_dir).contract_status_as_of(as_of)


def collections_worklist(spark: SparkSession, source_dir: str, as_of: AsOf = None, previous: AsOf = None) -> DataFrame:
    return field_work.collections_worklist(Book.read(spark, source_dir), as_of, previous)


def territory_reassignment(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return field_work.territory_reassignment(Book.read(spark, source_dir), as_of)


# ---------------------------------------------------------------- quality and builds

def publish_staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.publish_staging_views(spark, source_dir)


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_constraint_audit(Book.read(spark, source_dir))


def model_test_suite(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                     fail_on_error: bool = False) -> DataFrame:
    """Build and store the models, run the 74 declared checks over the stored
    tables, store the report and return it. If an error-severity check fails, that is logged as an error
    and the folder ``failed_checks`` gets an entry that a scheduler can watch;
    with ``fail_on_error`` it also raises."""
    root = store.warehouse_root(spark, source_dir)
    refresh.refresh_models(spark, source_dir, root, as_of, run_checks=True)
    report = store.read_table(spark, store.table_path(root, "model_test_report", "public"))
    try:
        quality.enforce(report)
    except quality.DataQualityError as failure:
        log.error("%s", failure)
        store.mkdir(spark, f"{root}/failed_checks/{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}")
        if fail_on_error:
            raise
    return report


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.load_sources(spark, source_dir, store.warehouse_root(spark, source_dir))


def refresh_models(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                   default_layer: str = "public") -> DataFrame:
    return refresh.refresh_models(spark, source_dir, store.warehouse_root(spark, source_dir), as_of, default_layer)


def history_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.history_listing(Book.read(spark, source_dir))


def stratified_audit_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                            seed: int = 20240101) -> DataFrame:
    return reports.stratified_audit_sample(Book.read(spark, source_dir), fraction, seed)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_identity_clusters(Book.read(spark, source_dir))


def risk_state_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.risk_state_projection(Book.read(spark, source_dir))


def monthly_snapshot_append(spark: SparkSession, source_dir: str, month: dt.date | str | None = None) -> DataFrame:
    """Bring the stored monthly history up to ``month`` (default: the month
    before the current one), rewriting only new or changed months."""
    root = store.warehouse_root(spark, source_dir)
    path = store.table_path(root, "contract_status_history", "snapshots")
    return incremental.append_monthly_snapshot(spark, path, Book.read(spark, source_dir),
                                               month or incremental.previous_month())


# ---------------------------------------------------------------- models of behaviour

def default_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the write-off model with a six-month time holdout, store the
    model and its holdout ROC AUC, and score every live contract."""
    book = Book.read(spark, source_dir)
    history = book.contract_status_historical.checkpoint()
    fitted = risk_model.train(history)
    root = store.warehouse_root(spark, source_dir)
    path = store.table_path(root, "default_risk_model", "models")
    version = f"{path}/v{int(time.time() * 1000):015d}"
    fitted.model.write().save(f"{version}/model")
    metrics = spark.createDataFrame(
        [(fitted.holdout_auc, fitted.train_rows, fitted.test_rows)],
        "holdout_roc_auc double, train_examples long, test_examples long")
    store.publish_table(metrics, store.table_path(root, "default_risk_metrics", "models"))
    log.info("default risk model: holdout ROC AUC %.4f on %d examples", fitted.holdout_auc, fitted.test_rows)
    return risk_model.score_latest(fitted.model, history)


def repayment_behaviour_segments(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return behaviour.repayment_behaviour_segments(Book.read(spark, source_dir), as_of)


def collections_forecast(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return behaviour.collections_forecast(Book.read(spark, source_dir), as_of)


def customer_lifetime_value(spark: SparkSession, source_dir: str, as_of: dt.date | str = "2024-06-30") -> DataFrame:
    return lifetime_value.customer_lifetime_value(Book.read(spark, source_dir), as_of)
