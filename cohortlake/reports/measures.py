"""Shared period measure definitions and the query plan that computes any subset of them together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, dense_rank, desc, expr

from cohortlake.operators.shaping import union_all
from cohortlake.plans.calendar import (
    DISPLAY_WINDOW_LENGTHS,
    Periods,
    parse_label,
    period_label,
)
from cohortlake.plans.tables import Star
from cohortlake.rules import CURRENT_SOURCE, INSIDE, INVOICE_PAYMENT, SUBSCRIPTION

PERIOD_KEYS = ["grain", "first_day"]

# Invoice payments are not purchases, so they do not make a customer active.
IS_PURCHASE = f"transaction_type != '{INVOICE_PAYMENT}'"
IS_OUTSTANDING = f"source_system = '{CURRENT_SOURCE}' and is_earned and not paid"

_IS_FEE = f"transaction_type = '{SUBSCRIPTION}'"
_UNDER_SUBSCRIPTION = f"{_IS_FEE} or is_subscription_service"
_STOPS = "int(has_delivery) + int(has_pickup)"

# Above this many sums, a second scan is cheaper than carrying them through the per-customer aggregation.
_CARRIED_SUMS = 10

# Additive sales measures: the SQL expression to sum over sales rows.
SALE_SUMS = {
    "sale_rows": "1",
    "revenue": "total_num",
    "rev_sub": f"if({_UNDER_SUBSCRIPTION}, total_num, 0)",
    "rev_client": f"if({_UNDER_SUBSCRIPTION}, 0, total_num)",
    "unpaid": f"if({IS_OUTSTANDING}, total_num, 0)",
    "collections": "collections",
    "stripe": "if(payment_type_std = 'Stripe', collections, 0)",
    "terminal": "if(payment_type_std = 'Terminal', collections, 0)",
    "cash": "if(payment_type_std = 'Cash', collections, 0)",
    "digital": "if(payment_type_std in ('Stripe', 'Terminal'), collections, 0)",
    "deliveries": "int(has_delivery)",
    "pickups": "int(has_pickup)",
    "stops": _STOPS,
    "inside_stops": f"if(route_category = '{INSIDE}', {_STOPS}, 0)",
    "items_delivered": "if(has_delivery, pieces, 0)",
    "delivery_revenue": "if(has_delivery, total_num, 0)",
    "processed_rows": "int(processing_days is not null)",
    "processing_days": "processing_days",
    "collected_rows": "int(time_in_store_days is not null)",
    "time_in_store_days": "time_in_store_days",
    "settled_rows": "int(days_to_payment is not null)",
    "days_to_payment": "days_to_payment",
    "new_revenue": "if(months_since_cohort = 0, total_num, 0)",
    "existing_revenue": "if(months_since_cohort > 0, total_num, 0)",
}

# Distinct customer counts: the aggregate predicate that a customer's sales in the period must satisfy.
CUSTOMER_COUNTS = {
    "payers": "true",
    "customers": f"bool_or({IS_PURCHASE})",
    "subscribers": f"bool_or({_IS_FEE})",
    "client_count": f"bool_or({IS_PURCHASE}) and not bool_or({_IS_FEE})",
    "covered_customers": "bool_or(is_subscription_service)",
    "new_customers": f"bool_or({IS_PURCHASE} and months_since_cohort <=> 0)",
    "existing_customers": f"bool_or({IS_PURCHASE}) and not bool_or({IS_PURCHASE} and months_since_cohort <=> 0)",
    "first_month_payers": "bool_or(months_since_cohort = 0)",
    "second_month_payers": "bool_or(months_since_cohort = 1)",
}

# Additive line item measures: the SQL expression to sum over line items.
LINE_SUMS = {
    "items_total": "quantity",
    "items_sub": "if(is_subscription_service, quantity, 0)",
    "items_client": "if(is_subscription_service, 0, quantity)",
    "express_items": "if(express, quantity, 0)",
    "line_revenue": "total",
}

# Ratio measures as (numerator, denominator). The result is 0 unless the denominator is positive.
RATIOS = {
    "avg_order_value": ("revenue", "items_total"),
    "new_customer_share": ("new_customers", "customers"),
    "items_per_customer": ("items_total", "customers"),
    "items_per_subscriber": ("items_sub", "subscribers"),
    "items_per_client": ("items_client", "client_count"),
    "sub_items_share": ("items_sub", "items_total"),
    "express_share": ("express_items", "items_total"),
    "rev_per_customer": ("revenue", "customers"),
    "rev_per_subscriber": ("rev_sub", "subscribers"),
    "rev_per_client": ("rev_client", "client_count"),
    "delivery_revenue_share": ("delivery_revenue", "revenue"),
    "delivery_rate": ("deliveries", "stops"),
    "rev_per_delivery": ("delivery_revenue", "deliveries"),
    "avg_processing_days": ("processing_days", "processed_rows"),
    "avg_time_in_store_days": ("time_in_store_days", "collected_rows"),
    "collection_rate": ("collections", "revenue"),
    "avg_days_to_payment": ("days_to_payment", "settled_rows"),
}


def compute_measures(
    star: Star, periods: Periods, measures: Sequence[str]
) -> DataFrame:
    """Compute ``measures`` for each period with sales, along with ``grain``, ``first_day`` and ``period_label``.

    Sales are assigned to periods by earned date, and line items by placed date.
    """
    base_measures = list(
        dict.fromkeys(base for name in measures for base in RATIOS.get(name, [name]))
    )
    line_measures = [name for name in base_measures if name in LINE_SUMS]
    sales_measures = [name for name in base_measures if name not in LINE_SUMS] or [
        "sale_rows"
    ]
    # Aggregate line items first: accessing their daily totals builds both fact tables concurrently.
    line_totals = (
        aggregate_lines(star, periods, line_measures) if line_measures else None
    )
    totals = aggregate_sales(periods.assign(star.sales, "earned_date"), sales_measures)
    if line_measures:
        totals = totals.join(line_totals, PERIOD_KEYS, "left").fillna(0, line_measures)
    return with_period_label(
        totals.selectExpr(*PERIOD_KEYS, *map(_measure_expr, measures))
    )


def periods_with_sales(star: Star, periods: Periods) -> DataFrame:
    """Return the ``grain``, ``first_day`` and ``period_label`` of each period with sales."""
    return compute_measures(star, periods, [])


def _measure_expr(name: str) -> str:
    if name not in RATIOS:
        return name
    numerator, denominator = RATIOS[name]
    return f"if({denominator} > 0, double({numerator}) / {denominator}, 0d) as {name}"


def aggregate_sales(
    sales: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = PERIOD_KEYS
) -> DataFrame:
    """Aggregate ``sales`` into the requested sums and exact distinct customer counts per group.

    Sales are normally scanned once. For counts, they are pre-aggregated to per-customer flags and sums, so only those
    are shuffled. This avoids multiple conditional distinct counts, each of which would duplicate every row. When many
    sums are requested, they are instead aggregated directly by group in a separate scan of only the columns they need.
    """
    sum_measures = [name for name in measures if name not in CUSTOMER_COUNTS]
    count_measures = [name for name in measures if name in CUSTOMER_COUNTS]
    sum_exprs = [
        expr(f"coalesce(sum({SALE_SUMS[name]}), 0) as {name}") for name in sum_measures
    ]
    if not count_measures:
        return sales.groupBy(*group_cols).agg(*sum_exprs)
    if len(sum_measures) > _CARRIED_SUMS:
        partial_totals = union_all(
            aggregate_sales(sales, subset, group_cols)
            for subset in (count_measures, sum_measures)
        )
        return partial_totals.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in (*count_measures, *sum_measures))
        )
    return (
        sales.groupBy(*group_cols, "customer_id_std")
        .agg(
            *(expr(f"{CUSTOMER_COUNTS[name]} as {name}") for name in count_measures),
            *sum_exprs,
        )
        .groupBy(*group_cols)
        .agg(
            *(count_if(name).alias(name) for name in count_measures),
            *(F.sum(name).alias(name) for name in sum_measures),
        )
    )


def aggregate_lines(
    star: Star,
    periods: Periods,
    measures: Sequence[str],
    group_cols: Sequence[str] = PERIOD_KEYS,
) -> DataFrame:
    """Sum ``measures`` over all line items, including those from business accounts and unmatched orders.

    Subscription coverage is only available in the daily totals, which contain only quantities.
    """

    def sum_by_group(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
        sum_exprs = (
            expr(f"coalesce(sum({LINE_SUMS[name]}), 0) as {name}") for name in measures
        )
        return periods.assign(lines, "item_date").groupBy(*group_cols).agg(*sum_exprs)

    if not {"items_sub", "items_client"} & set(measures):
        return sum_by_group(star.items, measures)
    quantities = sum_by_group(
        star.line_days, [name for name in measures if name.startswith("items_")]
    )
    other_measures = [name for name in measures if not name.startswith("items_")]
    return (
        quantities.join(sum_by_group(star.items, other_measures), list(group_cols))
        if other_measures
        else quantities
    )


def get_latest_periods(star: Star, periods: Periods, count: int) -> Periods:
    """Restrict single-grain ``periods`` to the latest ``count`` periods with sales.

    This scans one column and lets reports on recent periods skip the joins and distinct counts for all other periods.
    """
    period_starts = (
        periods.assign(star.sales, "earned_date").select("first_day").distinct()
    )
    latest_starts = period_starts.orderBy(desc("first_day")).take(count)
    return periods.since(latest_starts[-1].first_day) if latest_starts else periods


def get_display_periods(
    star: Star, periods: Periods, selected_period: str | None
) -> Periods:
    """Return the last 6 months or 13 weeks with sales through ``selected_period``, or all periods if it is None."""
    if selected_period is None:
        return periods
    return get_latest_periods(
        star,
        periods.through(selected_period),
        DISPLAY_WINDOW_LENGTHS[parse_label(selected_period)[0]],
    )


def with_period_label(totals: DataFrame) -> DataFrame:
    """Add ``period_label``. This runs after aggregation to avoid formatting a string for every fact row."""
    return totals.withColumn(
        "period_label", period_label(totals.grain, totals.first_day)
    )


def period_window(*partition_cols: str) -> WindowSpec:
    """Return a chronological window per grain. Partition size is bounded by the period count, not by data volume."""
    return Window.partitionBy("grain", *partition_cols).orderBy("first_day")


def with_recency(totals: DataFrame) -> DataFrame:
    """Add a ``recency`` rank, where 1 is the latest period of each grain."""
    return totals.withColumn(
        "recency",
        dense_rank().over(Window.partitionBy("grain").orderBy(desc("first_day"))),
    )


def unpivot_measures(
    totals: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per period and measure, with columns ``metric`` and ``metric_value`` (double)."""
    value_cols = [totals[name].cast("double").alias(name) for name in measures]
    return totals.unpivot(
        [*PERIOD_KEYS, "period_label", *keep], value_cols, "metric", "metric_value"
    )
