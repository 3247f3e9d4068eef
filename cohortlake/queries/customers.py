"""Entry points for customer analytics: cohorts, segments, concentration and lifetime value.

Passing a ``period`` such as ``2025-11`` limits monthly reports to the last six months with sales up to that period, and
customer rankings to that month. The values match those in the full report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans.calendar import Periods, shift_label
from cohortlake.plans.customer_quality import QUALITY_COLUMNS
from cohortlake.queries.inputs import AS_OF, MONTH, load_report_inputs, load_star
from cohortlake.reports import cohorts, concentration, estimates, rfm


def new_vs_existing(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return monthly customers, items and revenue, split by new and existing customers."""
    return cohorts.new_vs_existing(*load_report_inputs(spark, data_dir, as_of, period))


def cohort_age_measures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return monthly customers, items and revenue for cohorts aged zero to three months."""
    return cohorts.cohort_age_measures(
        *load_report_inputs(spark, data_dir, as_of, period)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each month's customer, item and revenue retention for the previous month's new customers."""
    return cohorts.cohort_retention(load_star(spark, data_dir), Periods(as_of))


def retention_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts for the first seven months of each sign-up cohort."""
    return cohorts.retention_heatmap(
        load_star(spark, data_dir, sales=cohorts.HEATMAP_COLUMNS)
    )


def reactivations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return monthly customer reactivations after three or more months of inactivity."""
    return cohorts.reactivations(
        *load_report_inputs(
            spark, data_dir, as_of, period, sales=cohorts.REACTIVATION_COLUMNS
        )
    )


def clv_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer lifetime value as mean monthly revenue times mean active lifespan."""
    return cohorts.clv_estimate(load_star(spark, data_dir))


def rfm_snapshot(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) per customer active in the seven months through ``month``."""
    return rfm.rfm_snapshot(load_star(spark, data_dir), month)


def rfm_scores(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Return the quintile scores and segment of each customer in the RFM snapshot."""
    return rfm.rfm_scores(load_star(spark, data_dir), month)


def rfm_segments(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Return the size and revenue of each RFM segment."""
    return rfm.rfm_segments(load_star(spark, data_dir), month)


def segment_migration(
    spark: SparkSession, data_dir: str, month: str = MONTH, months_back: int = 3
) -> DataFrame:
    """Return segment transitions over ``months_back`` months up to ``month``, to target win-back and loyalty offers."""
    return rfm.segment_migration(
        load_star(spark, data_dir), shift_label(month, -months_back), month
    )


def top_customer_shares(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return monthly multi-service customers and the revenue share of the top 20% by spend and by volume."""
    return concentration.top_customer_shares(
        *load_report_inputs(spark, data_dir, as_of, period)
    )


def approx_spend_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quintile boundaries of customer spend and volume per month."""
    return estimates.approx_spend_thresholds(
        load_star(spark, data_dir, **QUALITY_COLUMNS)
    )


def revenue_pareto(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Rank all customers by revenue within each month, with cumulative share to show concentration."""
    months = Periods(as_of).just(period) if period else Periods(as_of)
    return concentration.revenue_pareto(load_star(spark, data_dir), months)


def top_revenue_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period: str | None = None
) -> DataFrame:
    """Return the top 20 customers by revenue for each month."""
    months = Periods(as_of).just(period) if period else Periods(as_of)
    return concentration.top_revenue_customers(load_star(spark, data_dir), months)
