"""Entry points that conform the exports into star schema tables and their intermediate datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cohortlake.jobs.calendar import refresh_calendar
from cohortlake.jobs.conform import write_table
from cohortlake.jobs.profile import Profile
from cohortlake.plans import customers, invoices, items, orders, sales
from cohortlake.plans.tables import (
    CALENDAR,
    CUSTOMER_QUALITY,
    CUSTOMERS,
    ITEMS,
    SALES,
    Table,
)
from cohortlake.queries.inputs import load_exports, resolve_output_path, load_star
from cohortlake.session import materialize
from cohortlake.sources.downloads import select_latest_download
from cohortlake.sources.exports import DOWNLOADS
from cohortlake.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def latest_export_scan(
    spark: SparkSession, data_dir: str, required: bool = False
) -> DataFrame:
    """Read the latest valid order download, ignoring unrelated files. If ``required``, raise when there is none."""
    latest_df = select_latest_download(
        load_exports(spark, data_dir).read_downloads(newest_only=True),
        required=required,
    )
    return latest_df.withColumns(
        {name: latest_df[name].try_cast("bigint") for name in DOWNLOADS.integers}
    )


def build_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh and return the stored daily calendar, keeping it three months ahead of the latest download."""
    (as_of,) = (
        load_exports(spark, data_dir)
        .downloads.selectExpr("date(max(file_modified))")
        .first()
    )
    if as_of is None:
        return spark.createDataFrame([], CALENDAR.schema)
    return refresh_calendar(spark, resolve_output_path(spark, output), as_of)


def build_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the customer dimension: the current customer list plus customers from legacy orders."""
    return _build_table(spark, data_dir, CUSTOMERS, output)


def build_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the sales fact table: orders, fees and payments with cohorts, coverage and cycle times."""
    return _build_table(spark, data_dir, SALES, output)


def build_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the line-item fact table with standardized ids, category, service type and business flag."""
    return _build_table(spark, data_dir, ITEMS, output)


def build_customer_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each customer's monthly revenue, items and range of services used."""
    return _build_table(spark, data_dir, CUSTOMER_QUALITY, output)


def _build_table(
    spark: SparkSession, data_dir: str, table: Table, output: str | None
) -> DataFrame:
    with VersionedFolder(
        spark, resolve_output_path(spark, output)
    ).replacing() as version:
        return write_table(
            table,
            load_exports(spark, data_dir),
            load_star(spark, data_dir),
            version,
            Profile("building"),
        )


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform current and legacy orders to one typed schema, with standardized stores, ids and payment types."""
    exports = load_exports(spark, data_dir)
    return orders.conform_orders(exports.orders, exports.legacy, exports.rules)


def conform_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert invoice rows to transactions, matching payers by name and assigning gapless surrogate order ids."""
    exports = load_exports(spark, data_dir)
    orders_df = orders.parse_orders(exports.orders, exports.legacy, exports.rules)
    name_lookup_df = customers.build_name_lookup(exports.customers)
    return invoices.conform_invoices(
        exports.invoices, name_lookup_df, orders_df, exports.rules
    )


def customer_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each normalized customer name to a single account for payment attribution."""
    return customers.build_name_lookup(load_exports(spark, data_dir).customers)


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's 30-day fee intervals into continuous coverage periods and log how many were merged."""
    exports = load_exports(spark, data_dir)
    coverage_df = invoices.build_subscription_coverage(
        invoices.parse_invoices(exports.invoices, exports.rules),
        "name_key",
        exports.rules,
    )
    attributed_df = invoices.with_payers(
        coverage_df, customers.build_name_lookup(exports.customers)
    )
    periods_df = materialize(
        invoices.merge_subscription_periods(attributed_df), "periods"
    )
    period_count, payment_count = periods_df.agg(count("*"), F.sum("payments")).first()
    log.info(
        "%d periods of cover; %d overlapping intervals merged away",
        period_count,
        (payment_count or 0) - period_count,
    )
    return periods_df


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order id, flagged if the order was earned while its customer's subscription was active."""
    return sales.order_lookup(load_star(spark, data_dir).sales)


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product and price-list section by category and service type using keyword rules."""
    exports = load_exports(spark, data_dir)
    return items.classify_products(exports.items, exports.rules)


def unmatched_payer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer names that match no account, with the unattributed amount and the likeliest fuzzy match."""
    exports = load_exports(spark, data_dir)
    return invoices.find_unmatched_payers(
        exports.invoices, customers.build_name_lookup(exports.customers)
    )
