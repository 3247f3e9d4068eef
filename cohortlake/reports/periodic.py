"""Monthly and weekly reports on customers, items, revenue, logistics, operations and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    lag,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from cohortlake.functions.numbers import percent, ratio
from cohortlake.operators.shaping import conform_to_schema, zero_fill
from cohortlake.plans.calendar import MONTHLY, Periods
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import (
    PERIOD_KEYS,
    period_window,
    aggregate_lines,
    compute_measures,
    periods_with_sales,
    aggregate_sales,
)
from cohortlake.rules import INSIDE, OUTER

CORE_TOTALS_SCHEMA = """customers bigint, subscribers bigint, client_count bigint, items_total bigint, items_client bigint,
    items_sub bigint, revenue decimal(22,2), rev_client decimal(22,2), rev_sub decimal(22,2), deliveries bigint,
    pickups bigint, stops bigint"""
CORE_SCHEMA = f"{CORE_TOTALS_SCHEMA}, avg_order_value double"
CUSTOMER_MEASURES_SCHEMA = """customers bigint, subscribers bigint, client_count bigint, new_customers bigint,
    new_customer_share double, items_per_customer double, items_per_subscriber double, items_per_client double,
    sub_items_share double, rev_per_customer double, rev_per_subscriber double, rev_per_client double"""
LOGISTICS_SCHEMA = """deliveries bigint, pickups bigint, stops bigint, items_delivered bigint, delivery_revenue decimal(22,2),
    delivery_revenue_share double, delivery_rate double, rev_per_delivery double"""
PROCESSING_SCHEMA = "processed_rows bigint, avg_processing_days double, collected_rows bigint, avg_time_in_store_days double"
PAYMENTS_SCHEMA = """revenue decimal(22,2), collections decimal(22,2), stripe decimal(22,2), terminal decimal(22,2),
    cash decimal(22,2), collection_rate double, avg_days_to_payment double"""


def measure_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def select_report_columns(df: DataFrame, schema: str) -> DataFrame:
    """Conform ``df`` to a period report's output schema: ``grain``, ``period_label``, then the ``schema`` columns."""
    return conform_to_schema(df, f"grain string, period_label string, {schema}")


def _build_report(star: Star, periods: Periods, schema: str) -> DataFrame:
    return select_report_columns(
        compute_measures(star, periods, measure_names(schema)), schema
    )


def available_periods(star: Star, periods: Periods) -> DataFrame:
    """Return each closed period with sales, including its start and end dates and the prior period's label."""
    periods_df = compute_measures(star, periods, ["sale_rows"]).withColumns(
        {
            "last_day": expr(
                f"if(grain = '{MONTHLY}', last_day(first_day), first_day + 6)"
            ),
            "prior_label": lag("period_label").over(period_window()),
        }
    )
    return select_report_columns(
        periods_df,
        "first_day date, last_day date, sale_rows bigint, prior_label string",
    )


def core_measures(star: Star, periods: Periods) -> DataFrame:
    """Return customers, items, revenue and stops, with splits for subscribers and pay-per-order clients."""
    return _build_report(star, periods, CORE_SCHEMA)


def customer_measures(star: Star, periods: Periods) -> DataFrame:
    """Return the share of new customers, plus items and revenue per customer, subscriber and client."""
    return _build_report(star, periods, CUSTOMER_MEASURES_SCHEMA)


def logistics_measures(star: Star, periods: Periods) -> DataFrame:
    """Return delivery and pickup counts, items delivered and delivery revenue."""
    return _build_report(star, periods, LOGISTICS_SCHEMA)


def processing_efficiency(star: Star, periods: Periods) -> DataFrame:
    """Return the average days to clean an order and the average days it then remains in the store."""
    return _build_report(star, periods, PROCESSING_SCHEMA)


def payment_measures(star: Star, periods: Periods) -> DataFrame:
    """Compare revenue with collections by payment method. Collections are attributed to the order's earned period."""
    return _build_report(star, periods, PAYMENTS_SCHEMA)


def geo_split(star: Star, periods: Periods) -> DataFrame:
    """Compare inside-city and outer routes, including each category's percentage of their combined total."""
    routed_sales = periods.assign(
        star.sales.filter(col("route_category").isin(INSIDE, OUTER)), "earned_date"
    )
    totals = aggregate_sales(
        routed_sales,
        ["payers", "items_delivered", "stops", "revenue"],
        [*PERIOD_KEYS, "route_category"],
    )
    route_totals = zero_fill(
        periods_with_sales(star, periods), totals, route_category=[INSIDE, OUTER]
    )

    pct_to_measure = {
        "customers_pct": "payers",
        "items_pct": "items_delivered",
        "stops_pct": "stops",
        "revenue_pct": "revenue",
    }
    period_totals = {
        name: F.sum(name).over(Window.partitionBy(PERIOD_KEYS))
        for name in pct_to_measure.values()
    }
    percentages = {
        pct_col: percent(
            route_totals[name],
            when(period_totals[name] > 0, period_totals[name]).otherwise(1),
        )
        for pct_col, name in pct_to_measure.items()
    }
    return select_report_columns(
        route_totals.withColumns(percentages).withColumnRenamed("payers", "customers"),
        """route_category string, customers bigint, items_delivered bigint, stops bigint, revenue decimal(22,2),
        customers_pct double, items_pct double, stops_pct double, revenue_pct double""",
    )


def category_mix(star: Star, periods: Periods) -> DataFrame:
    """Return items, revenue and express items per garment category, ranked by item count."""
    categories = star.rules.item_categories.labels
    mix = _line_mix(star, periods, "item_category", categories)
    totals_window = Window.partitionBy(PERIOD_KEYS)
    rank_window = totals_window.orderBy(
        desc("items_total"), array_position(lit(categories), mix.item_category)
    )
    ranked = mix.withColumns(
        {
            "category_rank": row_number().over(rank_window),
            "period_express_share": ratio(
                F.sum("express_items").over(totals_window),
                F.sum("items_total").over(totals_window),
            ),
        }
    )
    return select_report_columns(
        ranked,
        """item_category string, items_total bigint, revenue decimal(22,2), express_items bigint, category_rank int,
        period_express_share double""",
    )


def service_mix(star: Star, periods: Periods) -> DataFrame:
    """Return items and revenue per service type."""
    mix = _line_mix(star, periods, "service_type", star.rules.service_types.labels)
    return select_report_columns(
        mix, "service_type string, items_total bigint, revenue decimal(22,2)"
    )


def _line_mix(
    star: Star, periods: Periods, dimension_col: str, labels: list[str]
) -> DataFrame:
    totals = aggregate_lines(
        star,
        periods,
        ["items_total", "line_revenue", "express_items"],
        [*PERIOD_KEYS, dimension_col],
    )
    mix = zero_fill(
        periods_with_sales(star, periods), totals, **{dimension_col: labels}
    )
    return mix.withColumnRenamed("line_revenue", "revenue")
