"""Entry points that run a streaming query over the available files and return its output table.

Subsequent calls with the same ``output`` process only new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.queries.inputs import AS_OF, load_exports, resolve_output_path
from cohortlake.session import apply_defaults
from cohortlake.sources.exports import (
    DOWNLOADS,
    INVOICES,
    ITEMS,
    ORDERS,
    Export,
    load_rules,
    repartition_small_input,
)
from cohortlake.streaming.downloads import FormatAlerts, LatestOrders
from cohortlake.streaming.items import ItemFacts
from cohortlake.streaming.orders import OrderLineReconciliation, WeeklyMeasures
from cohortlake.streaming.runtime import read_parquet_stream
from cohortlake.streaming.subscriptions import SubscriptionPeriods


def stream_item_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new line items to the fact table and return its totals by month, store, category and service."""
    job = ItemFacts(
        spark, resolve_output_path(spark, output), load_rules(spark, data_dir)
    )
    lines_df = _read_export_stream(spark, data_dir, ITEMS)
    job.start(lines_df, load_exports(spark, data_dir).customers).awaitTermination()
    return job.summary()


def stream_weekly_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each store's weekly customers, revenue, collections and stops from new orders."""
    job = WeeklyMeasures(
        spark, resolve_output_path(spark, output), load_rules(spark, data_dir)
    )
    orders_df = _read_export_stream(spark, data_dir, ORDERS)
    job.start(orders_df, load_exports(spark, data_dir).customers).awaitTermination()
    return job.read()


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert downloaded orders, keeping the latest version of each even when files arrive out of order."""
    job = LatestOrders(
        spark, resolve_output_path(spark, output), load_rules(spark, data_dir)
    )
    job.start(_read_export_stream(spark, data_dir, DOWNLOADS)).awaitTermination()
    version_cols = (
        "file_modified",
        "line_no",
        "customer_id_std",
        "earned",
        "total_num",
        "paid",
        "collections",
    )
    return job.read().select("order_id_std", *version_cols, "versions")


def stream_subscription_periods(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Incrementally update customers' subscription coverage periods from new fees and flag the active ones."""
    job = SubscriptionPeriods(
        spark, resolve_output_path(spark, output), load_rules(spark, data_dir)
    )
    invoices_df = _read_export_stream(spark, data_dir, INVOICES)
    job.start(invoices_df, load_exports(spark, data_dir).customers).awaitTermination()
    return job.read(as_of)


def stream_order_line_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the order and line-item streams and return the orders that do not reconcile."""
    job = OrderLineReconciliation(
        spark, resolve_output_path(spark, output), load_rules(spark, data_dir)
    )
    orders_df, lines_df = (
        _read_export_stream(spark, data_dir, export) for export in (ORDERS, ITEMS)
    )
    job.start(orders_df, lines_df).awaitTermination()
    return job.read()


def stream_format_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a downloaded file's dates fail to parse."""
    job = FormatAlerts(spark, resolve_output_path(spark, output))
    job.start(_read_export_stream(spark, data_dir, DOWNLOADS)).awaitTermination()
    return job.read()


def _read_export_stream(
    spark: SparkSession, data_dir: str, export: Export
) -> DataFrame:
    path = f"{data_dir}/{export.name}.parquet"
    return repartition_small_input(
        read_parquet_stream(apply_defaults(spark), path, export.schema), path
    )
