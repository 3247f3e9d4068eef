"""Sketch-based approximations of the most expensive metrics. Sketches merge map-side, which minimizes shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from cohortlake.operators.shaping import conform_to_schema
from cohortlake.plans.calendar import MONTHLY, WEEKLY, DISPLAY_WINDOW_LENGTHS, Periods
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import (
    IS_PURCHASE,
    PERIOD_KEYS,
    period_window,
    with_period_label,
)
from cohortlake.reports.periodic import select_report_columns

# HyperLogLog with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of percentile_approx is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
QUINTILE_EDGES = (20, 40, 60, 80)


def approx_active_customers(star: Star, periods: Periods) -> DataFrame:
    """Estimate distinct active customers per period, over the trailing display window, and cumulatively.

    All three estimates use the same per-period sketches, since a sketch union deduplicates returning customers.
    """
    sketches = (
        periods.assign(star.sales, "earned_date")
        .groupBy(PERIOD_KEYS)
        .agg(
            expr(f"count_if({IS_PURCHASE}) as sale_rows"),
            expr(
                f"hll_sketch_agg(if({IS_PURCHASE}, customer_id_std, null), {SKETCH_BITS}) as sketch"
            ),
        )
    )

    def estimate_customers_since(start: int) -> Column:
        return _estimate_cardinality(
            hll_union_agg("sketch").over(
                period_window().rowsBetween(start, Window.currentRow)
            )
        )

    monthly, weekly = (
        estimate_customers_since(1 - DISPLAY_WINDOW_LENGTHS[grain])
        for grain in (MONTHLY, WEEKLY)
    )
    estimates = {
        "customers": _estimate_cardinality(sketches.sketch),
        "trailing_customers": when(sketches.grain == MONTHLY, monthly).otherwise(
            weekly
        ),
        "customers_to_date": estimate_customers_since(Window.unboundedPreceding),
    }
    return select_report_columns(
        with_period_label(sketches.withColumns(estimates)),
        "sale_rows bigint, customers bigint, trailing_customers bigint, customers_to_date bigint",
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate an HLL sketch's distinct count. The self-union makes the result independent of insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_spend_thresholds(star: Star) -> DataFrame:
    """Estimate monthly quintile boundaries for customer revenue and item volume."""
    quantiles = [percentile / 100 for percentile in QUINTILE_EDGES]
    monthly_percentiles = star.customer_quality.groupBy("order_cohort_month").agg(
        lit(list(QUINTILE_EDGES)).alias("percent_level"),
        count("*").alias("customers"),
        percentile_approx("monthly_revenue", quantiles, RANK_ACCURACY).alias(
            "spend_edge"
        ),
        percentile_approx("monthly_items", quantiles, RANK_ACCURACY).alias(
            "volume_edge"
        ),
    )
    edges = inline(arrays_zip("percent_level", "spend_edge", "volume_edge"))
    return conform_to_schema(
        monthly_percentiles.select("order_cohort_month", "customers", edges),
        "order_cohort_month date, percent_level int, customers bigint, spend_edge decimal(22,2), volume_edge bigint",
    )
