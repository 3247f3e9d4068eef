"""Monthly signup cohort reports: acquisition, retention, reactivation and simple customer lifetime value (CLV).

A sale's cohort age is ``months_since_cohort``. Line items inherit the cohort ages of sales with the same order ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lag, posexplode

from cohortlake.functions.dates import months_between
from cohortlake.functions.numbers import ratio
from cohortlake.operators.shaping import conform_to_schema, zero_fill
from cohortlake.plans.calendar import MONTHLY, Periods
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import (
    IS_PURCHASE,
    PERIOD_KEYS,
    period_window,
    with_period_label,
    compute_measures,
    periods_with_sales,
    aggregate_sales,
)

# Minimum gap between purchases, in calendar months, for a customer to count as reactivated.
DORMANT_MONTHS = 3

# Sales columns required by each report.
REACTIVATION_COLUMNS = (
    "transaction_type",
    "customer_id_std",
    "is_earned",
    "earned_date",
    "order_cohort_month",
)
HEATMAP_COLUMNS = (
    "transaction_type",
    "customer_id_std",
    "cohort_month",
    "months_since_cohort",
)


def new_vs_existing(star: Star, periods: Periods) -> DataFrame:
    """Split monthly customers, revenue and items between new (signed up that month) and existing customers.

    A line item is counted once per distinct cohort age of its order. Null ages count as existing, and negative
    ages are excluded.
    """
    months = periods.only(MONTHLY)
    new_age_count = "int(array_contains(cohort_ages, 0))"
    existing_age_count = "(coalesce(array_size(filter(cohort_ages, age -> age > 0)), 0) + int(has_unknown_age))"
    item_totals = (
        months.assign(star.line_days, "item_date")
        .groupBy(PERIOD_KEYS)
        .agg(
            expr(f"sum(quantity * {new_age_count}) as new_items"),
            expr(f"sum(quantity * {existing_age_count}) as existing_items"),
        )
    )
    totals = compute_measures(
        star,
        months,
        ["new_customers", "existing_customers", "new_revenue", "existing_revenue"],
    )
    return conform_to_schema(
        zero_fill(totals, item_totals),
        """period_label string, new_customers bigint, existing_customers bigint, new_revenue decimal(22,2),
        existing_revenue decimal(22,2), new_items bigint, existing_items bigint""",
    )


def cohort_age_measures(star: Star, periods: Periods, max_age: int = 3) -> DataFrame:
    """Return monthly customers, revenue and items for each cohort age from 0 to ``max_age`` months."""
    totals = _aggregate_by_cohort_age(star, periods, max_age)
    per_customer = {
        "rev_per_customer": ratio(totals.revenue, totals.customers),
        "items_per_customer": ratio(totals.items_total, totals.customers),
    }
    return conform_to_schema(
        totals.withColumns(per_customer),
        """period_label string, cohort_age int, customers bigint, revenue decimal(22,2), items_total bigint,
        rev_per_customer double, items_per_customer double""",
    )


def cohort_retention(star: Star, periods: Periods) -> DataFrame:
    """Compute month-1 retention rates for customers, items and revenue.

    Each rate divides the month's age-1 value by the age-0 value of the previous month with sales. It is null if
    the denominator is zero or missing.
    """
    rate_measures = {
        "customer_retention": "customers",
        "item_retention": "items_total",
        "revenue_retention": "revenue",
    }
    pivoted = (
        _aggregate_by_cohort_age(star, periods, max_age=1)
        .groupBy(*PERIOD_KEYS, "period_label")
        .pivot("cohort_age", [0, 1])
        .agg(*(F.max(name).alias(name) for name in rate_measures.values()))
    )
    window = period_window()
    retention_cols = {
        rate: ratio(pivoted[f"1_{name}"], lag(f"0_{name}").over(window), otherwise=None)
        for rate, name in rate_measures.items()
    }
    return conform_to_schema(
        pivoted.withColumns(
            {"prior_label": lag("period_label").over(window), **retention_cols}
        ),
        """period_label string, prior_label string, customer_retention double, item_retention double,
        revenue_retention double""",
    )


def _aggregate_by_cohort_age(star: Star, periods: Periods, max_age: int) -> DataFrame:
    months = periods.only(MONTHLY)
    keys = [*PERIOD_KEYS, "cohort_age"]
    age = expr(
        f"if(months_since_cohort between 0 and {max_age}, months_since_cohort, -1)"
    )
    sales = months.assign(star.sales, "earned_date").withColumn("cohort_age", age)
    # Emit one row per cohort age for every month with sales, even if all of them fall outside the age range.
    sales_totals = (
        aggregate_sales(sales, ["payers", "revenue"], keys)
        .withColumnRenamed("cohort_age", "age")
        .withColumn("cohort_age", expr(f"explode(sequence(0, {max_age}))"))
        .groupBy(keys)
        .agg(
            expr("sum(if(age = cohort_age, payers, 0)) as customers"),
            expr("sum(if(age = cohort_age, revenue, 0)) as revenue"),
        )
    )
    lines = months.assign(star.line_days, "item_date").withColumn(
        "cohort_age", explode("cohort_ages")
    )
    return zero_fill(
        with_period_label(sales_totals),
        lines.groupBy(keys).agg(F.sum("quantity").alias("items_total")),
    )


def retention_heatmap(star: Star, max_age: int = 6) -> DataFrame:
    """Return active customers and retention relative to age 0, for all historical cohorts at ages 0 to ``max_age``."""
    purchases = star.sales.filter(
        f"{IS_PURCHASE} and months_since_cohort between 0 and {max_age}"
    )
    cohorts = (
        purchases.select("cohort_month", "months_since_cohort", "customer_id_std")
        .distinct()
        .groupBy("cohort_month")
        .agg(
            array(
                *(
                    expr(f"count_if(months_since_cohort = {age})")
                    for age in range(max_age + 1)
                )
            ).alias("active")
        )
    )
    grid = cohorts.select("*", posexplode("active").alias("cohort_age", "customers"))
    return grid.selectExpr(
        "cohort_month",
        "cohort_age",
        "customers",
        "customers / greatest(active[0], 1) as retention",
    )


def reactivations(star: Star, periods: Periods) -> DataFrame:
    """Count the customers reactivated each month after a purchase gap of at least ``DORMANT_MONTHS``."""
    months = periods.only(MONTHLY)
    by_month = months.assign(find_reactivations(star.sales), "month").groupBy(
        PERIOD_KEYS
    )
    counts = by_month.agg(count("*").alias("reactivated_customers"))
    return zero_fill(periods_with_sales(star, months), counts).select(
        "period_label", "reactivated_customers"
    )


def find_reactivations(sales: DataFrame) -> DataFrame:
    """Return the ``customer_id_std`` and ``month`` of every reactivation.

    Purchases are deduplicated first, so each customer's window partition has at most one row per month.
    """
    active = sales.filter(f"{IS_PURCHASE} and is_earned").selectExpr(
        "customer_id_std", "order_cohort_month as month"
    )
    previous_month = lag("month").over(
        Window.partitionBy("customer_id_std").orderBy("month")
    )
    gaps = active.distinct().withColumn("gap", months_between(previous_month, "month"))
    return gaps.filter(gaps.gap >= DORMANT_MONTHS).drop("gap")


def clv_estimate(star: Star) -> DataFrame:
    """Estimate CLV as average monthly revenue per customer times average customer lifespan in months."""
    customers = (
        star.sales.filter(f"{IS_PURCHASE} and months_since_cohort is not null")
        .groupBy("customer_id_std")
        .agg(
            expr("max(months_since_cohort) + 1 as lifespan"),
            expr("double(sum(total_num)) as revenue"),
        )
    )
    means = customers.selectExpr(
        "count(*) as customers",
        "avg(try_divide(revenue, lifespan)) as rate",
        "avg(lifespan) as months",
    )
    return means.selectExpr(
        "customers",
        "coalesce(rate, 0d) as avg_monthly_revenue",
        "if(rate is null, 0d, months) as avg_lifespan",
        "coalesce(rate * months, 0d) as simple_clv",
    )
