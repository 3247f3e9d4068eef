"""The line-item fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cohortlake.functions.classify import item_category, service_type
from cohortlake.functions.dates import is_populated, month_start, parse_time
from cohortlake.functions.identifiers import customer_id_std, order_id_std, store_std
from cohortlake.functions.numbers import money, whole_number
from cohortlake.operators.joins import flag_members, lookup_join
from cohortlake.operators.shaping import alias_columns, conform_to_schema
from cohortlake.plans.tables import ITEMS, LINE_DAYS, Table
from cohortlake.rules import CURRENT_SOURCE, DEFAULT_RULES, Rules


def parse_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse every raw line item into typed columns, dropping customer names and notes."""
    columns = {
        "store_std": store_std(lines.store_id, rules=rules),
        "customer_id_std": customer_id_std(lines.customer_id),
        "item_date": parse_time(lines.placed).cast("date"),
        "placed_filled": is_populated(lines.placed),
        "quantity": whole_number(lines.quantity),
        "total": money(lines.total),
        "express": whole_number(lines.express) != 0,
    }
    derived = {
        "order_id_std": order_id_std(col("order_id"), col("store_std"), rules),
        "item_cohort_month": month_start("item_date"),
    }
    parsed = lines.select(
        "order_id", "item_name", "section_name", *alias_columns(columns)
    ).withColumns(derived)
    # Keep order-level columns adjacent so their repeated values compress as one byte run in a shuffle.
    order_columns = (
        "store_std",
        "item_cohort_month",
        "placed_filled",
        "item_date",
        "customer_id_std",
        "order_id_std",
    )
    return parsed.select(
        *order_columns, "express", "section_name", "item_name", "quantity", "total"
    )


def with_business_flag(
    parsed_lines: DataFrame, business_accounts: DataFrame
) -> DataFrame:
    """Add ``is_business``. Unlike sales, the items table keeps rows from business accounts."""
    return flag_members(
        parsed_lines, business_accounts, "customer_id_std", "is_business"
    )


def items(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, table: Table = ITEMS
) -> DataFrame:
    """Classify parsed and flagged line items from known stores. All three steps support streaming.

    Labels are added last to keep them out of any shuffle between the steps.
    """
    labels = {
        "source_system": lit(CURRENT_SOURCE),
        "item_category": item_category(lines.item_name, lines.section_name, rules),
        "service_type": service_type(lines.section_name, rules),
    }
    return conform_to_schema(
        lines.filter("store_std is not null").withColumns(labels), table.schema
    )


def line_days(item_rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate daily item quantity by the subscription flag and cohort ages of each line's order.

    This is the only items-to-sales join the period reports need, and its output scales with the number of days.
    Lines with no matching sale are treated as non-subscription with an unknown cohort age.
    """
    orders = sales.groupBy("order_id_std").agg(
        expr("bool_or(is_subscription_service) as is_subscription_service"),
        expr("sort_array(collect_set(months_since_cohort)) as cohort_ages"),
        expr("bool_or(months_since_cohort is null) as has_unknown_age"),
    )
    unmatched_defaults = {"is_subscription_service": False, "has_unknown_age": True}
    lines = lookup_join(item_rows, orders, "order_id_std").fillna(unmatched_defaults)
    daily_groups = lines.groupBy("item_date", "item_cohort_month", *orders.columns[1:])
    return conform_to_schema(
        daily_groups.agg(F.sum("quantity").alias("quantity")), LINE_DAYS.schema
    )


def classify_products(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the category, service type and line count of each distinct product and section in the raw lines."""
    products = (
        lines.fillna("", ["item_name", "section_name"])
        .groupBy("item_name", "section_name")
        .agg(count("*").alias("line_count"))
    )
    return products.select(
        "item_name",
        "section_name",
        item_category(products.item_name, products.section_name, rules).alias(
            "item_category"
        ),
        service_type(products.section_name, rules).alias("service_type"),
        "line_count",
    )
