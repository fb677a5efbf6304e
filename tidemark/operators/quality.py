"""Data-quality checks.

Each ``check_*`` function returns the violating rows (empty means pass); NULL
passes every check except :func:`check_not_null`. :func:`quality_report` runs a
declared suite and reports one row per check, evaluating every check even when
earlier ones fail.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their ``occurrences``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows at or below zero."""
    return df.where(F.col(col) <= 0)


def check_date_range(df: DataFrame, col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated outside the inclusive range."""
    c = F.col(col)
    return df.where((c < F.lit(start)) | (c > F.lit(end)))


def check_allowed_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is not exactly one of ``values``."""
    return df.where(~F.col(col).isin(list(values)))


def check_between(df: DataFrame, col: str, low=0, high=1_000_000) -> DataFrame:
    """Rows outside the inclusive numeric range."""
    c = F.col(col)
    return df.where((c < F.lit(low)) | (c > F.lit(high)))


def check_required_columns(df: DataFrame, required: Sequence[str] = ("id", "created_at")) -> DataFrame:
    """One row per required name: whether a column of exactly that name exists.

    Missing columns are logged as a warning; the caller goes on.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        log.warning("required columns missing: %s", ", ".join(missing))
    return df.sparkSession.createDataFrame(
        [(c, c in present) for c in required], "column_name string, present boolean")


@dataclass(frozen=True)
class Check:
    """One declared assertion on a model column.

    ``kind`` is ``unique``, ``not_null``, ``positive``, ``date_range``,
    ``between`` or ``allowed``; ``args`` are its parameters.
    """

    model: str
    column: str
    kind: str
    severity: str = "error"
    args: tuple = ()

    @property
    def name(self) -> str:
        return self.kind


def _violation(check: Check) -> Column:
    """Predicate true on rows that violate a row-level check."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "positive":
        return c <= 0
    if check.kind == "date_range":
        start, end = check.args
        return (c < F.lit(start)) | (c > F.lit(end))
    if check.kind == "between":
        low, high = check.args
        return (c < F.lit(low)) | (c > F.lit(high))
    if check.kind == "allowed":
        return ~c.isin(list(check.args))
    raise ValueError(f"unknown check kind {check.kind!r}")


class QualityCheckFailed(RuntimeError):
    """Raised when an error-severity check fails; carries the report rows."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failed = [f"{r['model']}.{r['column_name']} {r['check_name']}" for r in report_rows if r["status"] == "fail"]
        super().__init__("quality checks failed: " + "; ".join(failed))


REPORT_SCHEMA = ("model string, column_name string, check_name string, severity string, "
                 "failures bigint, status string")


def quality_report(spark: SparkSession, models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check and report failures per check with status.

    Row-level checks of one model are a single aggregate of ``count_if``
    predicates (one scan per model). A uniqueness check counts distinct non-NULL
    values occurring more than once. ``status`` is ``pass`` with no failures,
    else ``fail`` for error severity and ``warn`` for warn severity.
    """
    parts = []
    for model, df in models.items():
        mine = [(i, c) for i, c in enumerate(checks) if c.model == model]
        rows = [(i, c) for i, c in mine if c.kind != "unique"]
        if rows:
            agg = df.agg(*[F.count_if(_violation(c)).alias(f"c{i}") for i, c in rows])
            parts.append(agg.select(F.explode(F.array(*[
                F.struct(F.lit(i).alias("check"), F.col(f"c{i}").cast("bigint").alias("failures"))
                for i, _ in rows])).alias("r")).select("r.*"))
        for i, c in (x for x in mine if x[1].kind == "unique"):
            parts.append(check_unique(df, c.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(F.lit(i).alias("check"), "failures"))
    # All checks of all models in one action; the per-check results are one row each.
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    found = {r["check"]: r["failures"] for r in merged.collect()}
    counts = {c: found[i] for i, c in enumerate(checks)}
    out = []
    for c in checks:
        n = counts[c]
        status = "pass" if n == 0 else ("warn" if c.severity == "warn" else "fail")
        out.append((c.model, c.column, c.name, c.severity, int(n), status))
        if status != "pass":
            log.warning("check %s.%s %s: %d failures (%s)", c.model, c.column, c.name, n, status)
    return spark.createDataFrame(out, REPORT_SCHEMA)


def raise_on_errors(report: DataFrame) -> None:
    """Raise :class:`QualityCheckFailed` if an error-severity check failed."""
    rows = [r.asDict() for r in report.collect()]
    if any(r["status"] == "fail" for r in rows):
        raise QualityCheckFailed(rows)


def mart_checks(date_range=(dt.date(2020, 1, 1), dt.date(2025, 12, 31)), amount_range=(0, 1_000_000)) -> list[Check]:
    """The sales mart's declared suite of 27 checks (two of them warnings)."""
    return [
        Check("customers_clean", "customer_id", "unique"),
        Check("customers_clean", "customer_id", "not_null"),
        Check("customers_clean", "email_lower", "unique"),
        Check("customers_clean", "email_lower", "not_null"),
        Check("customer_summary", "customer_id", "unique"),
        Check("customer_summary", "customer_id", "not_null"),
        Check("customer_summary", "email_domain", "not_null"),
        Check("stage_sales", "transaction_id", "unique"),
        Check("stage_sales", "transaction_id", "not_null"),
        Check("stage_sales", "order_date", "not_null"),
        Check("stage_sales", "order_date", "date_range", "warn", tuple(date_range)),
        Check("stage_sales", "amount", "not_null"),
        Check("stage_sales", "amount", "positive"),
        Check("stage_sales", "amount", "between", "warn", tuple(amount_range)),
        Check("sales_by_year", "year", "not_null"),
        Check("sales_by_year", "total_sales", "not_null"),
        Check("sales_by_year", "total_sales", "positive"),
        Check("sales_by_month", "year", "not_null"),
        Check("sales_by_month", "month", "not_null"),
        Check("sales_by_month", "total_sales", "not_null"),
        Check("sales_by_month", "total_sales", "positive"),
        Check("sales_by_channel", "channel", "not_null"),
        Check("sales_by_channel", "total_sales", "not_null"),
        Check("sales_by_channel", "total_sales", "positive"),
        Check("sales_by_category", "product_category", "not_null"),
        Check("sales_by_category", "total_sales", "not_null"),
        Check("sales_by_category", "total_sales", "positive"),
    ]
