"""Entry points for management reporting: rule-based insights, tracker KPIs and executive snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans.calendar import MONTHLY, WEEKLY
from cohortlake.queries.inputs import AS_OF, resolve_output_path, load_star
from cohortlake.reports import kpis
from cohortlake.reports.insight_rules import (
    CUSTOMERS,
    OPERATIONS,
    PAYMENTS,
    REVENUE,
    get_rules,
)
from cohortlake.reports.insights import insight_feed, evaluate_rules
from cohortlake.sources.versions import replace_table

_VALUE_COLUMNS = ("period_label", "rule_id", "rule_value")


def build_insights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Overwrite and return the table of all insights for the last closed month and week, in feed order."""
    return replace_table(
        insight_feed(load_star(spark, data_dir), as_of),
        resolve_output_path(spark, output),
    )


def insight_headlines(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the user-facing headline and detail text for each insight."""
    insights_df = evaluate_rules(load_star(spark, data_dir), as_of)
    return insights_df.select(
        "grain",
        "period_label",
        "rule_id",
        "category",
        "sentiment",
        "headline",
        "detail",
    )


def insights_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly revenue insights: MoM and YoY change, subscription share and concentration."""
    return evaluate_rules(
        load_star(spark, data_dir), as_of, get_rules(MONTHLY, REVENUE)
    ).select(*_VALUE_COLUMNS, "sentiment")


def insights_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly customer insights: active, new, retained, reactivated and multi-service customers."""
    return evaluate_rules(
        load_star(spark, data_dir), as_of, get_rules(MONTHLY, CUSTOMERS)
    ).select(*_VALUE_COLUMNS, "sentiment")


def insights_operations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly operations insights: top category and service, express work, deliveries, geography and speed."""
    insights_df = evaluate_rules(
        load_star(spark, data_dir), as_of, get_rules(MONTHLY, OPERATIONS)
    )
    return insights_df.select(*_VALUE_COLUMNS, "subject", "sentiment")


def insights_payments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly payment insights: digital share, collection rate, payment speed and unpaid share."""
    return evaluate_rules(
        load_star(spark, data_dir), as_of, get_rules(MONTHLY, PAYMENTS)
    ).select(*_VALUE_COLUMNS, "sentiment")


def insights_weekly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return eight insights for the last closed ISO week."""
    return evaluate_rules(load_star(spark, data_dir), as_of, get_rules(WEEKLY)).select(
        *_VALUE_COLUMNS, "sentiment"
    )


def kpi_monthly(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return tracker KPIs for the last six closed months, with month-over-month comparisons."""
    return kpis.kpi_monthly(load_star(spark, data_dir), as_of)


def kpi_weekly(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return tracker KPIs for the last 13 closed weeks, with week-over-week comparisons."""
    return kpis.kpi_weekly(load_star(spark, data_dir), as_of)


def exec_snapshot_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return four headline KPIs for the last closed month, compared month over month and year over year."""
    return kpis.exec_snapshot_month(load_star(spark, data_dir), as_of)


def exec_snapshot_week(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return four headline KPIs for the last closed week, with first-time customers, compared week over week."""
    return kpis.exec_snapshot_week(load_star(spark, data_dir), as_of)
