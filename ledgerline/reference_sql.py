"""Plain-SQL statements of what the models compute, for cross-checking.

Each model that can be stated in SQL has a ``.sql`` file beside its code,
written the straightforward way (self-joins, cross joins, two ledgers) over
the raw tables registered as views. ``statement(name)`` inlines the
statements a model reads as CTEs, giving one query for an independent engine
such as DuckDB. Where ``models_read`` names models, their tables must be there too.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE / "operators", _HERE / "plans", _HERE / "sources")

# Models each statement reads besides the raw tables.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "contract_status_as_of": ("fct_billing_cycle",),
    "contract_acq": ("stg_contracts", "stg_deals", "stg_reps"),
    "dim_contracts": ("stg_contracts", "stg_customers", "stg_reps", "stg_regions", "stg_deals"),
    "cash_rows": ("payment_dedup",),
    "settled_payments": ("stg_payments",),
    "payment_validation": ("stg_contracts", "stg_deals"),
    "unallocated_payments": ("stg_contracts", "stg_deals"),
    "cycle_status_detail": ("fct_billing_cycle",),
    "collections_monthly": ("cash_rows", "stg_contracts", "stg_customers"),
    "overpayment_credits": ("payment_log", "stg_contracts", "stg_deals"),
    "cash_vs_credit_reconciliation": ("fct_billing_cycle", "stg_payments", "stg_deals"),
    "rep_incentive_cycles_monthly": ("fct_billing_cycle",),
    "payment_timing_distribution": ("fct_billing_cycle",),
    "collection_efficiency": ("fct_billing_cycle", "cash_rows"),
    "cohort_repayment_curves": ("contract_status_historical",),
    "portfolio_at_risk_monthly": ("contract_status_historical",),
    "lifecycle_milestones": ("contract_status_historical",),
    "first_arrears_time": ("contract_status_historical",),
    "risk_migration_matrix": ("contract_status_historical",),
    "snapshot_consistency": ("contract_status_historical",),
    "status_change_log": ("contract_status_historical",),
    "contract_end_audit": ("stg_contracts", "stg_deals"),
    "arrears_aging": ("contract_status_current",),
    "customer_exposure": ("contract_status_current",),
    "region_portfolio_summary": ("contract_status_current", "dim_contracts"),
    "rep_departure_book": ("contract_status_current",),
    "rep_performance_monthly": ("contract_acq", "contract_status_current"),
    "status_label_disagreement": ("stg_contracts", "contract_status_current"),
    "expected_cashflow_schedule": ("fct_billing_cycle", "contract_status_current"),
    "payment_expected_progress": ("stg_payments", "stg_deals", "stg_contracts"),
    "cycle_cash_allocation": ("fct_billing_cycle", "cash_rows"),
    "contract_status_documented": ("cycle_cash_allocation", "cash_rows", "stg_contracts", "stg_deals"),
    "contract_progress_metrics": ("fct_billing_cycle", "contract_status_current", "contract_status_historical"),
    "history_listing": ("contract_status_historical",),
}


# Models that statements read as tables: their rules are tested on worked examples instead.
MODELS = ("payment_log", "fct_billing_cycle", "contract_status_current", "contract_status_historical")


@cache
def _text(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text().strip().rstrip(";")
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDENCIES.get(name, ()):
        if dep not in seen and dep not in MODELS:
            _ordered(dep, seen)
            seen.append(dep)
    return seen


def models_read(reads: tuple[str, ...]) -> set[str]:
    """Models among ``reads`` and what those read in turn."""
    return {m for r in reads for m in ([r] if r in MODELS else models_read(DEPENDENCIES.get(r, ())))}


def compose(text: str, reads: tuple[str, ...] = ()) -> str:
    """Self-contained SQL for ``text``, a query over the raw tables and the
    named statements in ``reads`` (inlined as CTEs with their own inputs)."""
    deps: list[str] = []
    for dep in reads:
        if dep not in deps and dep not in MODELS:
            _ordered(dep, deps)
            deps.append(dep)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS result"


def statement(name: str) -> str:
    """Self-contained SQL for ``name`` over the raw tables."""
    return compose(_text(name), DEPENDENCIES.get(name, ()))
