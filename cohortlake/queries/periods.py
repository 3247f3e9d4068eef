"""Entry points for reports aggregated by closed month and ISO week.

Passing a ``period`` such as ``2025-11`` or ``2026-W02`` limits a report to the last six months or 13 weeks with
sales up to that period. The values match those in the full report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans.calendar import Periods
from cohortlake.queries.inputs import (
    AS_OF,
    MONTH,
    resolve_output_path,
    load_report_inputs,
    load_star,
)
from cohortlake.reports import estimates, metrics, periodic, trends
from cohortlake.sources.versions import replace_table


def available_periods(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the closed months and ISO weeks with sales, which form the date spine of every period report."""
    return periodic.available_periods(load_star(spark, data_dir), Periods(as_of))


def core_measures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return customers, items, revenue and stops, split by subscribers and pay-per-order clients."""
    return periodic.core_measures(*load_report_inputs(spark, data_dir, as_of, period))


def customer_measures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return the share of new customers, plus items and revenue per customer, client and subscriber."""
    return periodic.customer_measures(
        *load_report_inputs(spark, data_dir, as_of, period)
    )


def logistics_measures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return stops, deliveries, pickups and delivery revenue."""
    return periodic.logistics_measures(
        *load_report_inputs(spark, data_dir, as_of, period)
    )


def geo_split(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Compare inside-city and outer routes by customers, items, stops and revenue."""
    return periodic.geo_split(*load_report_inputs(spark, data_dir, as_of, period))


def category_mix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return ranked garment categories with their items, revenue and express volume."""
    return periodic.category_mix(*load_report_inputs(spark, data_dir, as_of, period))


def service_mix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return items and revenue per service type."""
    return periodic.service_mix(*load_report_inputs(spark, data_dir, as_of, period))


def processing_efficiency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return mean days to clean an order and mean days in store after cleaning."""
    return periodic.processing_efficiency(
        *load_report_inputs(spark, data_dir, as_of, period)
    )


def payment_measures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Compare revenue with collections by payment method, and report days to payment."""
    return periodic.payment_measures(
        *load_report_inputs(spark, data_dir, as_of, period)
    )


def tidy_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Overwrite and return the labelled, long-format table of period measures for charts and exports."""
    metrics_df = metrics.tidy_metrics(
        load_star(spark, data_dir, **metrics.TIDY_COLUMNS), Periods(as_of)
    )
    return replace_table(metrics_df, resolve_output_path(spark, output))


def breakdown_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return long-format metrics by category, service, route and cohort age, plus monthly customer metrics."""
    return metrics.breakdown_metrics(load_star(spark, data_dir), Periods(as_of))


def metric_cards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, month: str = MONTH
) -> DataFrame:
    """Return a month's metrics for dashboard cards: formatted value, signed change and direction."""
    return metrics.metric_cards(load_star(spark, data_dir), Periods(as_of), month)


def period_over_period(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each core measure's change and direction relative to the previous period with sales."""
    return trends.period_over_period(load_star(spark, data_dir), Periods(as_of))


def year_over_year(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the headline measures with the same period of the previous year."""
    return trends.year_over_year(load_star(spark, data_dir), Periods(as_of))


def moving_average(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return three-period moving averages of the headline measures."""
    return trends.moving_average(load_star(spark, data_dir), Periods(as_of))


def approx_active_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate active customers per period, over a trailing window and to date, using mergeable sketches."""
    return estimates.approx_active_customers(load_star(spark, data_dir), Periods(as_of))
