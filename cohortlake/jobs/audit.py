"""Release audits that reconcile the loaded tables against staging control totals before publishing."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, when

from cohortlake.functions.dates import MAX_PARSE_FAILURE_PCT
from cohortlake.plans.tables import ITEMS, SALES, Table
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.sources import files
from cohortlake.sources.exports import Export

log = logging.getLogger(__name__)

AUDIT_FOLDER = "audits"

# Audit metrics are named "<check>: <subject>".
_RECONCILED_METRICS = ("rows", "earned_revenue", "pieces")
_FILLED = "filled_dates"
_READABLE = "readable_dates"

_AUDIT_SCHEMA = """attempt string, published boolean, checks array<struct<
    check_name: string, subject: string, expected: decimal(22,2), observed: decimal(22,2), passed: boolean>>"""

Metrics = Mapping[str, Any]
Check = dict[str, Any]


def build_control_metrics(
    table: Table, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Build the aggregates that must match between the staged and published copies of a table."""
    metrics = {f"rows: {table.name}": count("*")}
    if table is SALES:
        for transaction_type in rules.domains["transaction_type"]:
            is_earned = col("is_earned") & (col("transaction_type") == transaction_type)
            metrics[f"earned_revenue: {transaction_type}"] = F.sum(
                when(is_earned, col("total_num"))
            )
    if table is ITEMS:
        metrics[f"pieces: {table.name}"] = F.sum("quantity")
    return metrics


def build_date_metrics(
    export: Export, predicate: str = "true", **aliases: str
) -> dict[str, Column]:
    """Build aggregates that count an export's populated and parseable dates, over parsed rows matching ``predicate``.

    Each timestamp column needs a ``<column>_filled`` flag. ``aliases`` maps renamed columns to their new names.
    """
    metrics = {}
    for column in export.times:
        subject = f"{export.name}.{column}"
        metrics[f"{_FILLED}: {subject}"] = expr(
            f"count_if({predicate} and {column}_filled)"
        )
        metrics[f"{_READABLE}: {subject}"] = expr(
            f"count_if({predicate} and {aliases.get(column, column)} is not null)"
        )
    return metrics


def control_totals(metrics: Metrics) -> dict[str, Any]:
    """Filter a job's metrics to those used by the audit."""
    return {name: value for name, value in metrics.items() if ": " in name}


def check_date_parsing(metrics: Metrics) -> list[Check]:
    """Check that the parse failure rate of each export's date columns is within ``MAX_PARSE_FAILURE_PCT``."""
    counts = [
        (subject, populated, metrics[f"{_READABLE}: {subject}"])
        for subject, populated in _get_check_metrics(metrics, _FILLED)
    ]
    return [
        _check(
            _READABLE,
            subject,
            populated,
            parsed,
            100 * (populated - parsed) <= MAX_PARSE_FAILURE_PCT * populated,
        )
        for subject, populated, parsed in counts
    ]


def warn_on_date_parse_failures(metrics: Metrics) -> None:
    """Log a warning for each date column whose parse failure rate suggests a format change."""
    for check in check_date_parsing(metrics):
        if not check["passed"]:
            failure_count = check["expected"] - check["observed"]
            log.warning(
                "%s: %d of %d cells are unreadable",
                check["subject"],
                failure_count,
                check["expected"],
            )


def reconcile(control_metrics: Metrics, loaded_metrics: Metrics) -> list[Check]:
    """Compare each control total with the same metric on the loaded tables. Persisted amounts are strings."""
    comparisons = [
        (name, subject, Decimal(expected), loaded_metrics[f"{name}: {subject}"])
        for name in _RECONCILED_METRICS
        for subject, expected in _get_check_metrics(control_metrics, name)
    ]
    return [
        _check(name, subject, expected, observed, expected == observed)
        for name, subject, expected, observed in comparisons
    ]


def store_audit(spark: SparkSession, version_path: str, **results: Any) -> None:
    """Write a warehouse version's audit results to the audit history, whether or not it was published."""
    warehouse_path, _, version_name = version_path.rpartition("/")
    files.write_json(
        spark, f"{warehouse_path}/{AUDIT_FOLDER}/{version_name}.json", results
    )


def read_audits(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Read all stored audits, returning one row per check."""
    audits_df = spark.read.schema(_AUDIT_SCHEMA).json(
        f"{warehouse_path}/{AUDIT_FOLDER}", multiLine=True, pathGlobFilter="*.json"
    )
    return audits_df.select("attempt", inline("checks"), "published")


def _get_check_metrics(metrics: Metrics, check_name: str) -> list[tuple[str, Any]]:
    prefix = f"{check_name}: "
    return [
        (name.removeprefix(prefix), value)
        for name, value in sorted(metrics.items())
        if name.startswith(prefix)
    ]


def _check(
    name: str, subject: str, expected: Any, observed: Any, passed: bool
) -> Check:
    return {
        "check_name": name,
        "subject": subject,
        "expected": expected,
        "observed": observed,
        "passed": passed,
    }
