"""Entry points for identity resolution, clustering and predictive models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.models import clusters, dormancy, forecast, identity, lifetime_value
from cohortlake.plans.calendar import MONTHLY, period_end, shift_label
from cohortlake.plans.customers import build_name_lookup
from cohortlake.queries.inputs import AS_OF, MONTH, load_exports, load_star
from cohortlake.reports.cohorts import DORMANT_MONTHS


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customers by shared contact details and legacy names so returning customers are not counted as new."""
    name_lookup_df = build_name_lookup(load_exports(spark, data_dir).customers)
    return identity.resolve_identities(
        load_star(spark, data_dir).customers, name_lookup_df
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, month: str = MONTH
) -> DataFrame:
    """Return six customer clusters fitted on recency, frequency and spend, alongside the rule-based segments."""
    return clusters.cluster_customers(load_star(spark, data_dir), month)


def dormancy_prediction(
    spark: SparkSession, data_dir: str, month: str = MONTH
) -> DataFrame:
    """Return each customer's predicted dormancy risk and actual outcome for the three months through ``month``."""
    star = load_star(spark, data_dir, sales=dormancy.SALES_COLUMNS)
    return dormancy.predict_dormancy(star, shift_label(month, -DORMANT_MONTHS))


def probabilistic_clv(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each customer's probability of being active and next 90 days' value, as of the last closed month end."""
    return lifetime_value.predict_clv(
        load_star(spark, data_dir), period_end(as_of, MONTHLY, -1)
    )


def weekly_revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast revenue per route one week ahead, backtested on the last 13 closed weeks."""
    return forecast.weekly_revenue_forecast(load_star(spark, data_dir), as_of)
