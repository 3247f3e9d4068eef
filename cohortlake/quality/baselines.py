"""Compare a rebuilt table with its baseline, or a download with the previous one."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.diff import (
    ColumnChanges,
    diff_columns,
    diff_by_key,
    diff_rows,
)
from cohortlake.plans.tables import Table
from cohortlake.session import materialize
from cohortlake.sources.exports import find_table_path
from cohortlake.sources.stored import read_stored_table

log = logging.getLogger(__name__)

# These columns depend on the as-of date, so they can differ between runs.
_RELATIVE_COLUMNS = (
    "is_current_month",
    "is_current_quarter",
    "is_current_year",
    "is_current_week",
)


@dataclass(frozen=True)
class VerificationResult:
    """The outcome of comparing a table with its baseline; ``surplus`` holds the rows that differ."""

    passed: bool
    baseline_rows: int
    current_rows: int
    columns: ColumnChanges
    surplus: DataFrame

    def surplus_by(self, key: str) -> DataFrame:
        """Count the rows found on only one side, grouped by ``key``. A changed row counts on both sides."""
        return self.surplus.groupBy(key).agg(
            *(F.sum(side).alias(side) for side in ("only_baseline", "only_current"))
        )


def verify(
    name: str,
    baseline: DataFrame,
    current: DataFrame,
    ignore: Sequence[str] = _RELATIVE_COLUMNS,
) -> VerificationResult:
    """Compare two tables as multisets of rows over their shared columns, and log whether they match."""
    column_diff = diff_columns(baseline.columns, current.columns)
    compared_columns = [column for column in column_diff.shared if column not in ignore]
    row_diff = materialize(diff_rows(baseline, current, compared_columns), "surplus")
    passed = (
        not (column_diff.missing or column_diff.extra or column_diff.reordered)
        and row_diff.isEmpty()
    )
    result = VerificationResult(
        passed, baseline.count(), current.count(), column_diff, row_diff
    )
    _log_comparison(
        name, passed, result.baseline_rows, result.current_rows, column_diff
    )
    return result


def verify_stored(
    spark: SparkSession, table: Table, baseline_folder: str, current_folder: str
) -> VerificationResult | None:
    """Run ``verify`` on a stored table. Return ``None`` if it has no baseline; otherwise both copies must exist."""
    if find_table_path(spark, baseline_folder, table.name) is None:
        log.info("SKIP %s: no baseline in %s", table.name, baseline_folder)
        return None
    return verify(
        table.name,
        read_stored_table(spark, baseline_folder, table),
        read_stored_table(spark, current_folder, table),
    )


def compare_downloads(
    name: str, baseline: DataFrame, current: DataFrame, key: str
) -> DataFrame:
    """Return ``diff_by_key`` for two downloads of an export, logging whether they match and any column changes."""
    findings = materialize(diff_by_key(baseline, current, key), "findings")
    finding_counts = dict(findings.groupBy("finding").sum("tally").collect())
    row_counts = finding_counts.pop("baseline_rows"), finding_counts.pop("current_rows")
    column_diff = diff_columns(baseline.columns, current.columns)
    _log_comparison(
        name,
        not any(finding_counts.values()) and not column_diff.reordered,
        *row_counts,
        column_diff,
    )
    return findings


def _log_comparison(
    name: str,
    passed: bool,
    baseline_rows: int,
    current_rows: int,
    column_diff: ColumnChanges,
) -> None:
    log.log(
        logging.INFO if passed else logging.WARNING,
        "%s %s: %d rows, baseline %d; missing columns %s, extra columns %s, column order %s",
        "PASS" if passed else "FAIL",
        name,
        current_rows,
        baseline_rows,
        column_diff.missing,
        column_diff.extra,
        "differs" if column_diff.reordered else "is the same",
    )
