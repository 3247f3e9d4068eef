"""Helpers that load exports, rules and conformed tables from a directory for the entry points."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from cohortlake.jobs.conform import Conformer
from cohortlake.jobs.refresh import STAGING_FOLDER, RefreshJob
from cohortlake.plans.calendar import MONTHLY, Periods, last_closed_label
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import get_display_periods
from cohortlake.session import apply_defaults, scratch_path
from cohortlake.sources import files
from cohortlake.sources.exports import Exports

# Entry point defaults: the extraction date of the full exports and the last closed month as of that date.
AS_OF = date(2026, 2, 18)
MONTH = last_closed_label(AS_OF, MONTHLY)

_conformers: dict[str, tuple[object, Conformer]] = {}
_conformers_lock = threading.Lock()


def load_exports(spark: SparkSession, data_dir: str, **table_overrides: str) -> Exports:
    """Load the raw exports from ``data_dir``."""
    return Exports(apply_defaults(spark), data_dir, table_overrides)


def load_star(spark: SparkSession, data_dir: str, **columns: Sequence[str]) -> Star:
    """Load the conformed tables that a refresh wrote to ``data_dir``, or build them from its raw exports.

    Built tables are cached in the scratch directory until the application ends or an export is rewritten.
    If ``columns`` are given for a fact table, only those are built, unless the full table is already available.
    """
    exports = load_exports(spark, data_dir)
    fingerprints = exports.footprints()
    if not fingerprints and files.exists(spark, f"{data_dir}/{STAGING_FOLDER}"):
        return RefreshJob(spark, data_dir, AS_OF).newest_star()
    current_inputs = (spark, exports.rules, fingerprints)
    with _conformers_lock:
        cached_inputs, conformer = _conformers.get(exports.folder, (None, None))
        if cached_inputs != current_inputs or not conformer.is_intact():
            conformer = Conformer(exports, scratch_path(spark, "star"))
            _conformers[exports.folder] = (current_inputs, conformer)
    return conformer.narrowed(**columns) if columns else conformer.star


def load_report_inputs(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    period: str | None,
    **columns: Sequence[str],
) -> tuple[Star, Periods]:
    """Return the star schema and reporting periods: the display window up to ``period``, or all closed periods."""
    star = load_star(spark, data_dir, **columns)
    return star, get_display_periods(star, Periods(as_of), period)


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return a job's output path, defaulting to a scratch directory."""
    return str(output) if output else scratch_path(spark, "output")
