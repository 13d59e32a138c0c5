"""Physical plans stay JVM-side and never pair every row with every row."""

import contextlib
import io
import os

import pytest

from ledgerline.operators.quality import Suite, expression_is_true, not_null
from ledgerline.plans import jobs

# Jobs that only build a plan (no writes, no training) when called.
LAZY = [
    "payment_log", "fct_billing_cycle", "contract_status_current", "contract_status_as_of", "contract_acq",
    "dim_contracts", "payment_dedup", "collections_monthly", "approx_distinct_payers_monthly",
    "top_contracts_by_payments", "unallocated_payments", "payment_log_settled_only", "payment_cash_deltas",
    "payment_expected_progress", "overpayment_credits", "cash_vs_credit_reconciliation", "cycle_cash_allocation",
    "rep_incentive_cycles_monthly", "payment_timing_distribution", "approx_payment_delay_quantiles",
    "collection_efficiency", "cohort_repayment_curves", "portfolio_at_risk_monthly", "lifecycle_milestones",
    "first_arrears_time", "risk_migration_matrix", "snapshot_consistency", "contract_end_audit", "device_reuse",
    "region_mismatch", "signup_to_contract_lag", "contract_status_documented", "cycle_status_detail",
    "expected_cashflow_schedule", "arrears_aging", "customer_exposure", "region_portfolio_summary",
    "rep_departure_book", "rep_performance_monthly", "status_label_disagreement", "contract_progress_metrics",
    "contract_age_flags", "source_constraint_audit", "stratified_audit_sample", "repayment_behaviour_segments",
    "collections_forecast",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_udf_or_cross_join(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    plan = out.getvalue()
    assert "== Physical Plan ==" in plan
    assert not [f for f in FORBIDDEN if f in plan]


def test_row_checks_share_one_scan(spark, data_dir):
    payments = spark.read.parquet(os.path.join(data_dir, "odd", "payments.parquet"))
    suite = Suite([*not_null("payments", "id", "contract_id", "amount", "payment_date"),
                   expression_is_true("payments", "amount", "amount > 0")])
    report = suite.run({"payments": payments})
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report.explain()
    assert out.getvalue().count("FileScan") == 1
    failures = {(r.column_name, r.check_type): r.failures for r in report.collect()}
    assert len(failures) == 5
    assert failures["contract_id", "not_null"] == payments.filter("contract_id is null").count()
    assert failures["amount", "expression"] == payments.filter("amount <= 0").count()
