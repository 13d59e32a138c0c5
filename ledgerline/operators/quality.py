"""Declarative data-quality checks run as distributed queries.

A check names a target table, a column and a kind; running a suite returns
one report row per check with its failure count. Cheap row-level checks on
the same table (not-null, accepted values, expressions) share one
aggregation pass; uniqueness is a grouped count and relationships are
anti-joins. Nothing is collected: the report is itself a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("target", "column_name", "check_type", "failures", "status")


class DataQualityError(RuntimeError):
    """Raised when an error-severity check fails."""


@dataclass(frozen=True)
class Check:
    target: str
    column: str
    kind: str  # not_null | unique | relationships | accepted_values | expression
    parent: str | None = None  # relationships: parent table name
    parent_column: str | None = None
    values: tuple[str, ...] = ()
    expression: str | None = None
    where: str | None = None
    severity: str = "error"  # error | warn


def not_null(target: str, *columns: str) -> list[Check]:
    return [Check(target, c, "not_null") for c in columns]


def unique(target: str, column: str) -> Check:
    return Check(target, column, "unique")


def relationship(target: str, column: str, parent: str, parent_column: str) -> Check:
    return Check(target, column, "relationships", parent=parent, parent_column=parent_column)


def accepted_values(target: str, column: str, values: Sequence[str], where: str | None = None) -> Check:
    return Check(target, column, "accepted_values", values=tuple(values), where=where)


def expression_is_true(target: str, column: str, expression: str, severity: str = "error") -> Check:
    return Check(target, column, "expression", expression=expression, severity=severity)


def _scoped(df: DataFrame, check: Check) -> DataFrame:
    return df.filter(check.where) if check.where else df


def _row(check: Check, failures: Column) -> list[Column]:
    return [F.lit(check.target).alias("target"), F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_type"), failures.cast("long").alias("failures"),
            F.lit(check.severity).alias("_severity")]


def _row_level(df: DataFrame, checks: list[Check]) -> DataFrame:
    """All not-null, expression and accepted-values checks of one table in a
    single aggregation pass."""
    aggs = []
    for i, ch in enumerate(checks):
        scope = F.expr(ch.where) if ch.where else F.lit(True)
        if ch.kind == "not_null":
            aggs.append(F.count_if(scope & F.col(ch.column).isNull()).alias(f"c{i}"))
        elif ch.kind == "expression":
            aggs.append(F.count_if(scope & ~F.coalesce(F.expr(ch.expression), F.lit(True))).alias(f"c{i}"))
        else:
            c = F.col(ch.column)
            bad = scope & c.isNotNull() & ~c.isin(*ch.values)
            aggs.append(F.count_distinct(F.when(bad, c)).alias(f"c{i}"))
    # The one aggregated row is unfolded into a row per check; a union of selects would read the table once for each.
    rows = F.array(*(F.struct(*_row(ch, F.col(f"c{i}"))) for i, ch in enumerate(checks)))
    return df.agg(*aggs).select(F.inline(rows))


def _unique(df: DataFrame, ch: Check) -> DataFrame:
    c = F.col(ch.column)
    dup = _scoped(df, ch).filter(c.isNotNull()).groupBy(c).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("n")).select(*_row(ch, F.col("n")))


def _relationship(df: DataFrame, parent: DataFrame, ch: Check) -> DataFrame:
    keys = parent.select(F.col(ch.parent_column).alias("_parent_key"))
    orphans = _scoped(df, ch).filter(F.col(ch.column).isNotNull()).join(
        keys, F.col(ch.column) == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("n")).select(*_row(ch, F.col("n")))


@dataclass
class Suite:
    checks: list[Check] = field(default_factory=list)

    def run(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> DataFrame:
        """Report with one row per check: target, column_name, check_type,
        failures and status ('pass', 'warn' or 'fail')."""
        resolved: dict[str, DataFrame] = {}

        def table(name: str) -> DataFrame:
            if name not in resolved:
                t = tables[name]
                resolved[name] = t() if callable(t) else t
            return resolved[name]

        parts: list[DataFrame] = []
        grouped: dict[str, list[Check]] = {}
        for ch in self.checks:
            if ch.kind in ("not_null", "expression", "accepted_values"):
                grouped.setdefault(ch.target, []).append(ch)
            elif ch.kind == "unique":
                parts.append(_unique(table(ch.target), ch))
            elif ch.kind == "relationships":
                parts.append(_relationship(table(ch.target), table(ch.parent), ch))
            else:
                raise ValueError(f"unknown check kind {ch.kind}")
        for target, checks in grouped.items():
            parts.append(_row_level(table(target), checks))
        report = reduce(DataFrame.unionByName, parts)
        status = (F.when(F.col("failures") == 0, "pass")
                  .when(F.col("_severity") == "warn", "warn").otherwise("fail"))
        return report.select("target", "column_name", "check_type", "failures", status.alias("status"))


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` when any error-severity check failed."""
    failed = report.filter(F.col("status") == "fail").select("target", "column_name", "check_type").collect()
    if failed:
        names = ", ".join(f"{r.target}.{r.column_name}:{r.check_type}" for r in failed[:20])
        raise DataQualityError(f"{len(failed)} data checks failed: {names}")
    return report
