"""Accounts receivable reports for completed orders. Payments on account are not applied to order balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, desc_nulls_last, lit

from cohortlake.functions.classify import first_match
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.ranking import top_n_per_group
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import IS_OUTSTANDING

# Inclusive upper bound of each aging bucket, in days. Older and undated orders fall into OVERDUE_BUCKET.
AGE_BUCKETS = {30: "0-30 days", 60: "31-60 days", 90: "61-90 days"}
OVERDUE_BUCKET = "90+ days"

_ORDER_COLUMNS = [
    "customer_id_std",
    "customer_name",
    "order_id_std",
    "placed_date",
    "total_num",
    "days_outstanding",
]


def outstanding_summary(star: Star) -> DataFrame:
    """Return one row with the unpaid order count, amount and customer count, including unmatched customers."""
    return star.sales.filter(IS_OUTSTANDING).selectExpr(
        "count(*) as order_count",
        "coalesce(sum(total_num), 0) as amount",
        "count(distinct customer_id_std) as customer_count",
    )


def aging_buckets(star: Star, as_of: date) -> DataFrame:
    """Aggregate all unpaid orders into aging buckets by days since they were placed."""
    unpaid_orders = _get_unpaid_orders(star, as_of)
    bucket = first_match(
        [
            (unpaid_orders.days_outstanding <= max_days, label)
            for max_days, label in AGE_BUCKETS.items()
        ],
        OVERDUE_BUCKET,
    )
    return unpaid_orders.groupBy(bucket.alias("age_bucket")).agg(
        count("*").alias("order_count"), F.sum("total_num").alias("amount")
    )


def outstanding_orders(star: Star, as_of: date) -> DataFrame:
    """Return unpaid orders that match the customer table, with the customer name and days outstanding."""
    return lookup_join(
        _get_unpaid_orders(star, as_of), _names(star), "customer_id_std", "inner"
    ).select(_ORDER_COLUMNS)


def oldest_first() -> list[Column | str]:
    """Return the sort keys that prioritise unpaid orders for collection, oldest first."""
    return [
        desc_nulls_last("days_outstanding"),
        "order_id_std",
        "customer_id_std",
        "total_num",
    ]


def outstanding_oldest(star: Star, as_of: date, limit: int = 20) -> DataFrame:
    """Return the ``limit`` oldest unpaid orders."""
    oldest_orders = top_n_per_group(
        outstanding_orders(star, as_of), oldest_first(), limit, "age_rank"
    )
    return oldest_orders.select("age_rank", *_ORDER_COLUMNS)


def outstanding_by_customer(star: Star, as_of: date, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` known customers by outstanding balance, with their oldest unpaid order's date and age."""
    balances = (
        _get_unpaid_orders(star, as_of)
        .groupBy("customer_id_std")
        .agg(
            count("*").alias("order_count"),
            F.sum("total_num").alias("amount"),
            F.min("placed_date").alias("oldest_order_date"),
            F.max("days_outstanding").alias("max_days_outstanding"),
        )
    )
    debtors = _names(star).join(balances, "customer_id_std")
    top_debtors = top_n_per_group(
        debtors, [desc("amount"), "customer_id_std"], limit, "debt_rank"
    )
    return top_debtors.select("debt_rank", *debtors.columns)


def _get_unpaid_orders(star: Star, as_of: date) -> DataFrame:
    return star.sales.filter(IS_OUTSTANDING).withColumn(
        "days_outstanding", datediff(lit(as_of), "placed_date")
    )


def _names(star: Star) -> DataFrame:
    return star.customers.select("customer_id_std", "customer_name")
