"""Streaming jobs for incoming orders: weekly store metrics and order-to-line-item reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from cohortlake.functions.dates import week_label
from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.plans.customers import get_business_accounts
from cohortlake.plans.items import parse_lines
from cohortlake.plans.orders import filter_valid_keys, parse_orders
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.session import materialize
from cohortlake.sources.versions import KeyedTable, build_partition_filter
from cohortlake.streaming.runtime import start_update_stream

# Maximum allowed difference between an order's total and the sum of its line items.
AMOUNT_TOLERANCE = 1

_STORE_WEEK_KEY = ["period_label", "store_std"]
_WEEKLY_SUM_COLUMNS = ("order_rows", "revenue", "collections", "stops")
_WEEKLY_SCHEMA = """store_std string, period_label string, order_rows bigint, customers bigint, revenue decimal(22,2),
    collections decimal(22,2), stops bigint"""


class WeeklyMeasures:
    """Aggregate orders, customers, revenue, collections and stops by store and ISO week, excluding business accounts.

    Streaming aggregations do not support exact distinct counts, so state is kept per customer and week. Each
    micro-batch upserts the changed customer-weeks, then reads and re-aggregates only the affected week partitions.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._folder = base_dir
        self._rules = rules
        self._customer_weeks = KeyedTable(
            spark,
            f"{base_dir}/customer_weeks",
            [*_STORE_WEEK_KEY, "customer_id_std"],
            partition_by="period_label",
        )
        self._weeks = KeyedTable(spark, f"{base_dir}/weeks", _STORE_WEEK_KEY)

    def start(
        self, orders: DataFrame, customer_export: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start aggregating a stream of raw orders."""
        business_accounts = materialize(
            get_business_accounts(customer_export), "businesses"
        )
        totals = (
            filter_valid_keys(parse_orders(orders, rules=self._rules))
            .groupBy(
                expr("trunc(date(earned), 'week') as week"),
                "store_std",
                "customer_id_std",
            )
            .agg(
                count("*").alias("order_rows"),
                F.sum("total_num").alias("revenue"),
                F.sum("collections").alias("collections"),
                expr("count_if(has_delivery) + count(pickup_date) as stops"),
            )
        )
        return start_update_stream(
            totals,
            self._folder,
            lambda batch_df: self._recount(batch_df, business_accounts),
            every,
        )

    def _recount(self, batch_df: DataFrame, business_accounts: DataFrame) -> None:
        updates = batch_df.dropna(subset=["week", "customer_id_std"]).withColumn(
            "period_label", week_label("week")
        )
        partition_filter = build_partition_filter(
            self._customer_weeks.upsert(updates), "period_label"
        )
        weekly_totals = (
            self._customer_weeks.read()
            .filter(partition_filter)
            .join(business_accounts, "customer_id_std", "left_anti")
            .groupBy(_STORE_WEEK_KEY)
            .agg(
                count("*").alias("customers"),
                *(F.sum(name).alias(name) for name in _WEEKLY_SUM_COLUMNS),
            )
        )
        self._weeks.upsert(conform_to_schema(weekly_totals, _WEEKLY_SCHEMA))

    def read(self) -> DataFrame:
        """Return the current weekly metrics table."""
        return self._weeks.read()


class OrderLineReconciliation:
    """Detect orders without line items, orphaned line items, and mismatches between order and line-item totals.

    Either side can arrive arbitrarily late, so a stream-stream join would have to keep every row in state. Aggregating
    the union of both streams by order ID keeps only four values per order.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._folder = base_dir
        self._rules = rules
        self._orders = KeyedTable(spark, f"{base_dir}/orders", ["order_id_std"])

    def start(
        self, orders: DataFrame, line_items: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start reconciling a stream of raw orders against a stream of raw line items."""
        streams = [
            filter_valid_keys(parse_orders(orders, rules=self._rules)).selectExpr(
                "order_id_std", "total_num as of_order"
            ),
            filter_valid_keys(parse_lines(line_items, self._rules)).selectExpr(
                "order_id_std", "total as of_line"
            ),
        ]
        problem_expr = f"""case when order_rows = 0 then 'no_order' when line_count = 0 then 'no_lines'
            when abs(order_total - line_total) > {AMOUNT_TOLERANCE} then 'amount' end"""
        totals = (
            union_all(streams)
            .groupBy("order_id_std")
            .agg(
                count("of_order").alias("order_rows"),
                count("of_line").alias("line_count"),
                expr("coalesce(sum(of_order), 0) as order_total"),
                expr("coalesce(sum(of_line), 0) as line_total"),
            )
            .withColumn("problem", expr(problem_expr))
        )
        return start_update_stream(totals, self._folder, self._orders.upsert, every)

    def read(self) -> DataFrame:
        """Return the orders that currently fail reconciliation."""
        return self._orders.read().filter("problem is not null")
