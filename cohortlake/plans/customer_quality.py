"""Monthly revenue, item counts and service usage per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, struct, when

from cohortlake.operators.joins import lookup_join
from cohortlake.rules import DEFAULT_RULES, ORDER, SUBSCRIPTION, Rules

# A service counts as used if it makes up at least this percentage of the customer's monthly revenue.
SERVICE_SHARE_PCT = 10

# Columns of the two fact tables that this table depends on.
QUALITY_COLUMNS = {
    "sales": (
        "transaction_type",
        "customer_id_std",
        "order_id_std",
        "total_num",
        "is_earned",
        "order_cohort_month",
        "is_subscription_service",
    ),
    "items": (
        "customer_id_std",
        "order_id_std",
        "item_cohort_month",
        "quantity",
        "total",
        "service_type",
        "is_business",
    ),
}

_KEY = ["customer_id_std", "order_cohort_month"]


def filter_consumer_lines(items: DataFrame) -> DataFrame:
    """Filter out line items from business accounts, which the sales table also excludes."""
    return items.filter("not is_business")


def build_customer_months(
    sales: DataFrame, items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one row per customer and month with an earned sale, with the quality metrics and ``sales_without_lines``.

    A customer is multi-service if they subscribe or use at least two services. Any customer with items counts as
    using at least one.
    """
    lines = filter_consumer_lines(items)
    revenue = (
        _align_sales_to_line_months(sales, lines)
        .groupBy(_KEY)
        .agg(
            expr(
                f"sum(if(transaction_type = '{ORDER}', total_num, 0)) as order_revenue"
            ),
            expr(
                f"sum(if(transaction_type = '{SUBSCRIPTION}', total_num, 0)) as subscription_revenue"
            ),
            expr("sum(total_num) as monthly_revenue"),
            expr(
                f"bool_or(is_subscription_service or (transaction_type = '{SUBSCRIPTION}' and total_num > 0))"
            ).alias("subscribes"),
            expr("count_if(not has_lines) as sales_without_lines"),
        )
    )
    services = {
        f"service_{i}": service for i, service in enumerate(rules.service_types.labels)
    }
    usage = lines.groupBy(
        "customer_id_std", col("item_cohort_month").alias("order_cohort_month")
    ).agg(
        F.sum("quantity").alias("monthly_items"),
        *(
            F.sum(when(lines.service_type == service, lines.total)).alias(name)
            for name, service in services.items()
        ),
    )
    num_qualifying = " + ".join(
        f"if({name} * 100 >= monthly_revenue * {SERVICE_SHARE_PCT}, 1, 0)"
        for name in services
    )
    services_used = f"greatest(if(monthly_revenue > 0, {num_qualifying}, 0), int(monthly_items > 0))"
    return (
        revenue.join(usage, _KEY, "left")
        .fillna({"monthly_items": 0})
        .withColumn("services_used", expr(services_used))
        .withColumn("is_multi_service", expr("services_used >= 2 or subscribes"))
        .drop("subscribes", *services)
    )


def _align_sales_to_line_months(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each earned sale to the month of its line items, so an order's revenue and items share a month.

    An order with line items in two months counts fully in both. If its line items are undated or missing, it keeps
    its own month.
    """
    line_months = lines.groupBy("order_id_std").agg(
        collect_set(struct("item_cohort_month")).alias("line_months")
    )
    return (
        lookup_join(sales.filter("is_earned"), line_months, "order_id_std")
        .selectExpr(
            "*", "line_months is not null as has_lines", "inline_outer(line_months)"
        )
        .withColumn(
            "order_cohort_month", coalesce("item_cohort_month", "order_cohort_month")
        )
    )
