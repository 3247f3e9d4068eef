"""Customer revenue concentration reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit

from cohortlake.functions.numbers import ratio
from cohortlake.operators.percentiles import exact_percentile
from cohortlake.operators.ranking import with_running_totals, top_n_per_group
from cohortlake.operators.shaping import conform_to_schema, zero_fill
from cohortlake.plans.calendar import MONTHLY, Periods
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import (
    PERIOD_KEYS,
    with_period_label,
    periods_with_sales,
    aggregate_sales,
)

# Customers at or above this percentile form the top quintile.
TOP_PERCENTILE = 80


def revenue_pareto(star: Star, periods: Periods) -> DataFrame:
    """Rank customers by revenue within each month and add the cumulative percentage of monthly revenue."""
    amounts = {"revenue_rank": lit(1), "so_far": col("revenue")}
    ranked = with_running_totals(
        _customer_revenue(star, periods),
        _revenue_sort_order(),
        amounts,
        by=["first_day"],
    )
    return conform_to_schema(
        with_period_label(ranked).withColumn(
            "cumulative_pct", expr("100 * try_divide(double(so_far), so_far_total)")
        ),
        """period_label string, customer_id_std string, customer_name string, revenue decimal(22,2),
        revenue_rank bigint, cumulative_pct double""",
    )


def top_revenue_customers(star: Star, periods: Periods, count: int = 20) -> DataFrame:
    """Return the top ``count`` customers by revenue for each month."""
    top_n = top_n_per_group(
        _customer_revenue(star, periods),
        _revenue_sort_order(),
        count,
        "revenue_rank",
        by=["first_day"],
    )
    return conform_to_schema(
        with_period_label(top_n),
        "period_label string, revenue_rank int, customer_id_std string, customer_name string, revenue decimal(22,2)",
    )


def _customer_revenue(star: Star, periods: Periods) -> DataFrame:
    """Aggregate revenue by month and customer, then inner join customer names.

    Aggregating first reduces the join input to one row per customer per month.
    """
    sales = periods.only(MONTHLY).assign(star.sales, "earned_date")
    names = star.customers.select("customer_id_std", "customer_name")
    return aggregate_sales(sales, ["revenue"], [*PERIOD_KEYS, "customer_id_std"]).join(
        names, "customer_id_std"
    )


def _revenue_sort_order() -> list[Column | str]:
    return [desc("revenue"), "customer_id_std"]


def top_customer_shares(star: Star, periods: Periods) -> DataFrame:
    """Return monthly multi-service customer counts and top-quintile revenue shares.

    The top quintile is computed separately by spend and by item volume, and includes ties at the threshold.
    """
    months = periods.only(MONTHLY)
    customers = months.assign(star.customer_quality, "order_cohort_month")
    basis_cols = {"spend": "monthly_revenue", "volume": "monthly_items"}
    unpivoted = customers.withColumn("revenue", customers.monthly_revenue).unpivot(
        ["first_day", "revenue"], list(basis_cols.values()), "basis", "value"
    )
    pivot_exprs = (
        expr(f"max(if(basis = '{column}', {metric}, null)) as {alias}")
        for basis, column in basis_cols.items()
        for metric, alias in (
            ("percentile", f"{basis}_threshold"),
            ("top_weight", f"top_{basis}_revenue"),
        )
    )
    percentiles = exact_percentile(
        unpivoted, "value", TOP_PERCENTILE, ["first_day", "basis"], weight="revenue"
    )
    totals = customers.groupBy("first_day").agg(
        F.count("*").alias("active_customers"),
        count_if("is_multi_service").alias("multi_service"),
        F.sum("monthly_revenue").alias("revenue"),
    )
    shares = {
        f"{basis}_share": ratio(col(f"top_{basis}_revenue"), col("revenue"))
        for basis in basis_cols
    }
    metrics = totals.join(
        percentiles.groupBy("first_day").agg(*pivot_exprs), "first_day"
    ).withColumns(shares)
    return conform_to_schema(
        zero_fill(periods_with_sales(star, months), metrics),
        """period_label string, active_customers bigint, multi_service bigint, spend_threshold double,
        volume_threshold double, top_spend_revenue decimal(22,2), top_volume_revenue decimal(22,2),
        spend_share double, volume_share double""",
    )


def top_quintile_revenue(star: Star, periods: Periods) -> DataFrame:
    """Sum each period's revenue from customers at or above ``TOP_PERCENTILE`` by spend, as ``top_fifth_revenue``."""
    revenue = aggregate_sales(
        periods.assign(star.sales, "earned_date"),
        ["revenue"],
        [*PERIOD_KEYS, "customer_id_std"],
    )
    percentiles = exact_percentile(
        revenue, "revenue", TOP_PERCENTILE, PERIOD_KEYS, weight="revenue"
    )
    return percentiles.selectExpr(*PERIOD_KEYS, "top_weight as top_fifth_revenue")
