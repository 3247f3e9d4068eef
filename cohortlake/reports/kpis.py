"""Management reports: KPI trackers for recent periods and executive snapshots of the latest period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, min_by, month, try_divide, when, year

from cohortlake.functions.formatting import format_period
from cohortlake.functions.numbers import rounded_percent
from cohortlake.operators.shaping import conform_to_schema, zero_fill
from cohortlake.plans.calendar import MONTHLY, WEEKLY, DISPLAY_WINDOW_LENGTHS, Periods
from cohortlake.plans.tables import Star
from cohortlake.reports.insight_rules import REVENUE, get_rules
from cohortlake.reports.insights import evaluate_rules
from cohortlake.reports.measures import (
    PERIOD_KEYS,
    period_window,
    get_latest_periods,
    compute_measures,
    with_recency,
)

# The weekly revenue trend is neutral when the absolute percent change is at most this threshold.
WEEKLY_TREND_PCT = 2

_SNAPSHOT_MEASURES = ("items_total", "revenue", "stops")

_KPI_SCHEMA_TEMPLATE = """period_label string, revenue decimal(22,2), collections decimal(22,2), customers bigint, {}
    items_total bigint, stops bigint, subscriptions bigint, avg_processing_days double, revenue_vs_prior decimal(22,1),
    customers_vs_prior decimal(22,1), collection_rate decimal(22,1), revenue_trend string"""


def kpi_monthly(star: Star, as_of: date) -> DataFrame:
    """Return KPIs for the latest six months with sales. New customers are signups, with or without a purchase.

    ``revenue_trend`` is set only for the last closed month, to the sentiment of its first revenue insight by rule ID.
    """
    months = Periods(as_of).only(MONTHLY)
    signups = (
        months.assign(star.customers, "cohort_month")
        .groupBy(PERIOD_KEYS)
        .agg(count("*").alias("new_customers"))
    )
    trend = (
        evaluate_rules(star, as_of, get_rules(MONTHLY, REVENUE))
        .groupBy("period_label")
        .agg(min_by("sentiment", "rule_id").alias("revenue_trend"))
    )
    kpis = zero_fill(_compute_kpis(star, months), signups).join(
        trend, "period_label", "left"
    )
    formatted = kpis.withColumn("period_label", format_period(col("period_label")))
    return conform_to_schema(
        formatted, _KPI_SCHEMA_TEMPLATE.format("new_customers bigint,")
    )


def kpi_weekly(star: Star, as_of: date) -> DataFrame:
    """Return KPIs for the latest 13 weeks with sales."""
    kpis = _compute_kpis(star, Periods(as_of).only(WEEKLY))
    change = kpis.revenue_vs_prior
    trend = (
        when(change > WEEKLY_TREND_PCT, "positive")
        .when(change < -WEEKLY_TREND_PCT, "negative")
        .when(change.isNotNull(), "neutral")
    )
    return conform_to_schema(
        kpis.withColumn("revenue_trend", trend), _KPI_SCHEMA_TEMPLATE.format("")
    )


def _compute_kpis(star: Star, periods: Periods) -> DataFrame:
    aliases = {"payers": "customers", "covered_customers": "subscriptions"}
    names = [
        "revenue",
        "collections",
        *aliases,
        "items_total",
        "stops",
        "processing_days",
        "processed_rows",
    ]
    n_periods = DISPLAY_WINDOW_LENGTHS[periods.grains[0]]
    totals = compute_measures(
        star, get_latest_periods(star, periods, n_periods + 1), names
    ).withColumnsRenamed(aliases)

    def percent_change_vs_prior(name: str) -> Column:
        prior = lag(name).over(period_window())
        return when(prior > 0, rounded_percent(totals[name] - prior, prior))

    kpis = totals.withColumns(
        {
            "avg_processing_days": try_divide("processing_days", "processed_rows"),
            "revenue_vs_prior": percent_change_vs_prior("revenue"),
            "customers_vs_prior": percent_change_vs_prior("customers"),
            "collection_rate": when(
                totals.revenue > 0, rounded_percent(totals.collections, totals.revenue)
            ),
        }
    )
    return with_recency(kpis).filter(col("recency") <= n_periods)


def exec_snapshot_month(star: Star, as_of: date) -> DataFrame:
    """Return four KPIs for the latest month with sales, with month-over-month and year-over-year changes."""
    months = get_latest_periods(star, Periods(as_of).only(MONTHLY), 13)
    totals = compute_measures(
        star, months, ["payers", *_SNAPSHOT_MEASURES]
    ).withColumnRenamed("payers", "customers")
    month_index = year("first_day") * 12 + month("first_day")
    year_ago_window = (
        Window.partitionBy("grain", "metric")
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    snapshot = _build_snapshot(
        totals, "customers", year_ago_value=F.max("current_value").over(year_ago_window)
    )
    return snapshot.withColumns(
        {
            "mom_pct": _percent_change("prior_value"),
            "yoy_pct": _percent_change("year_ago_value"),
        }
    )


def exec_snapshot_week(star: Star, as_of: date) -> DataFrame:
    """Return four KPIs for the latest week with sales, with week-over-week changes.

    Customers count as new in the week of their first sale.
    """
    weeks = get_latest_periods(star, Periods(as_of).only(WEEKLY), 2)
    first_sales = star.sales.groupBy("customer_id_std").agg(
        F.min("earned_date").alias("first_sale")
    )
    new_customers = (
        weeks.assign(first_sales, "first_sale")
        .groupBy(PERIOD_KEYS)
        .agg(count("*").alias("new_customers"))
    )
    totals = zero_fill(compute_measures(star, weeks, _SNAPSHOT_MEASURES), new_customers)
    return _build_snapshot(totals, "new_customers").withColumn(
        "wow_pct", _percent_change("prior_value")
    )


def _build_snapshot(
    totals: DataFrame, customer_metric: str, **comparisons: Column
) -> DataFrame:
    """Return one row per metric for the latest period, rounded to an integer, with its prior value and comparisons."""
    metric_cols = [
        F.round(name).cast("bigint").alias(name)
        for name in (customer_metric, *_SNAPSHOT_MEASURES)
    ]
    comparisons = {
        "prior_value": lag("current_value").over(period_window("metric")),
        **comparisons,
    }
    return (
        with_recency(totals)
        .unpivot(
            [*PERIOD_KEYS, "period_label", "recency"],
            metric_cols,
            "metric",
            "current_value",
        )
        .withColumns(comparisons)
        .filter("recency = 1")
        .select("period_label", "metric", "current_value", *comparisons)
    )


def _percent_change(baseline_col: str) -> Column:
    return rounded_percent(col("current_value") - col(baseline_col), col(baseline_col))
