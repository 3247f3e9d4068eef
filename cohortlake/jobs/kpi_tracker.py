"""Accumulate each run's KPIs in a tracker table to retain history beyond the six-month and thirteen-week windows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, lit

from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.plans.tables import Star
from cohortlake.reports.kpis import kpi_monthly, kpi_weekly
from cohortlake.session import materialize, map_concurrently
from cohortlake.sources.versions import KeyedTable

log = logging.getLogger(__name__)

TRACKER_SCHEMA = """grain string, period_label string, written_as_of date, revenue decimal(22,2), customers bigint,
    new_customers bigint, items_total bigint, stops bigint, subscriptions bigint, avg_processing_days decimal(12,2),
    revenue_vs_prior decimal(22,1), customers_vs_prior decimal(22,1), collection_rate decimal(22,1),
    revenue_trend string"""

_REPORTS_BY_GRAIN = {"Monthly": kpi_monthly, "Weekly": kpi_weekly}


def update_tracker(star: Star, as_of: date, folder: str) -> DataFrame:
    """Upsert the latest KPIs by grain and period, creating the tracker on first use, and return the full table."""

    def compute_kpis(grain: str) -> DataFrame:
        column_exprs = {
            "grain": lit(grain),
            "written_as_of": lit(as_of),
            "avg_processing_days": bround("avg_processing_days", 2),
        }
        return materialize(
            _REPORTS_BY_GRAIN[grain](star, as_of).withColumns(column_exprs), "kpis"
        )

    kpis = union_all(
        map_concurrently(star.spark, compute_kpis, list(_REPORTS_BY_GRAIN)).values()
    )
    tracker = KeyedTable(star.spark, folder, ["grain", "period_label"])
    existing_df = tracker.read() if tracker.exists() else None
    upserted_df = tracker.upsert(conform_to_schema(kpis, TRACKER_SCHEMA))
    num_updated = (
        0
        if existing_df is None
        else upserted_df.join(existing_df, tracker.keys, "left_semi").count()
    )
    log.info(
        "KPI tracker as of %s: %d rows updated, %d created",
        as_of,
        num_updated,
        upserted_df.count() - num_updated,
    )
    return tracker.read()
