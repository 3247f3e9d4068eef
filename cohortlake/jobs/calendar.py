"""Refresh the stored calendar so that its date range and current-period flags are valid for the as-of date."""

from __future__ import annotations

import logging
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cohortlake.errors import MissingInput
from cohortlake.plans.calendar import FLAGGED_UNITS, build_calendar_days, calendar_end
from cohortlake.sources.versions import read_current_version, replace_table

log = logging.getLogger(__name__)


def get_stale_reason(spark: SparkSession, path: str, as_of: date) -> str | None:
    """Return the reason the calendar at ``path`` is stale for ``as_of``, or ``None`` if it is up to date."""
    flag_checks = (
        f"bool_and(is_current_{unit} <=> (trunc(calendar_date, '{unit}') = trunc(date'{as_of}', '{unit}')))"
        for unit in FLAGGED_UNITS
    )
    try:
        max_date, *flag_results = (
            read_current_version(spark, path)
            .selectExpr("max(calendar_date)", *flag_checks)
            .first()
        )
    except MissingInput:
        return "it is missing"
    except (PySparkException, Py4JJavaError):
        log.debug("reading the calendar in %s failed", path, exc_info=True)
        return "it is unreadable"
    if max_date is None or max_date < calendar_end(as_of):
        return f"it ends on {max_date}, before {calendar_end(as_of)}"
    stale_units = [
        unit for unit, is_valid in zip(FLAGGED_UNITS, flag_results) if not is_valid
    ]
    return (
        f"it flags the wrong {' and '.join(stale_units)} as current for {as_of}"
        if stale_units
        else None
    )


def refresh_calendar(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """Return the stored calendar, rebuilding it first if it is stale."""
    reason = get_stale_reason(spark, path, as_of)
    if reason is None:
        log.info("the calendar is up to date")
        return read_current_version(spark, path)
    log.info("rewriting the calendar: %s", reason)
    return replace_table(build_calendar_days(spark, as_of), path)
