"""Incrementally update the current POS system's orders and their monthly metrics from daily downloads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from cohortlake.functions.dates import month_label, month_start
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.shaping import conform_to_schema, zero_fill
from cohortlake.plans.orders import (
    CONFORMED_ORDERS_SCHEMA,
    filter_valid_keys,
    get_latest_order_versions,
    parse_orders,
)
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.session import materialize
from cohortlake.sources.versions import KeyedTable, build_partition_filter

log = logging.getLogger(__name__)

_STORED_SCHEMA = f"{CONFORMED_ORDERS_SCHEMA}, outcome string, month date"
_METRIC_COLUMNS = ("revenue", "collections", "customers")


@dataclass(frozen=True)
class MergeResult:
    """Result of a merge: ``replaced`` holds the overwritten rows and ``written`` holds the updated or inserted rows."""

    replaced: DataFrame
    written: DataFrame


class OrderTable:
    """The stored orders, partitioned by the ``month`` in which they were earned.

    ``outcome`` records whether a row was kept from the full export, or updated or inserted by a later merge.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._table = KeyedTable(spark, folder, ["order_id_std"], partition_by="month")
        self._rules = rules

    def start_from(self, order_export: DataFrame) -> None:
        """Overwrite the table from a full export, dropping orders without an ID."""
        orders = filter_valid_keys(parse_orders(order_export, rules=self._rules))
        self._table.replace(
            _to_stored_schema(orders.withColumn("outcome", lit("kept")))
        )

    def merge(self, downloads: DataFrame) -> MergeResult:
        """Upsert the latest downloaded version of each order, replacing all its stored rows. Only changes are written.

        The partition cannot be derived from an order ID, so the ID column is scanned first. Full rows are read only
        from the matching month partitions.
        """
        changes = materialize(
            get_latest_order_versions(downloads, self._rules), "changes"
        )
        replaced_df = lookup_join(
            self.read(), changes.select("order_id_std"), "order_id_std", "left_semi"
        )
        replaced_df = materialize(
            replaced_df.filter(build_partition_filter(replaced_df, "month")), "replaced"
        )
        matched_keys = replaced_df.select(
            "order_id_std", lit("updated").alias("outcome")
        ).distinct()
        outcomes = changes.join(matched_keys, "order_id_std", "left").fillna(
            {"outcome": "inserted"}
        )
        upserted_df = self._table.upsert(_to_stored_schema(outcomes))

        counts = outcomes.selectExpr(
            "count_if(outcome = 'updated')", "count(*)", "coalesce(sum(versions), 0)"
        )
        num_updated, num_orders, num_versions = counts.first()
        log.info(
            "orders merged: %d updated, %d inserted; %d older versions and %d unusable rows ignored",
            num_updated,
            num_orders - num_updated,
            num_versions - num_orders,
            downloads.count() - num_versions,
        )
        return MergeResult(replaced_df, upserted_df)

    def read(self) -> DataFrame:
        """Return the current orders."""
        return self._table.read()


class MonthlyMetrics:
    """Stored monthly revenue, collections and customer counts for earned orders from non-business customers."""

    def __init__(self, spark: SparkSession, folder: str, businesses: DataFrame) -> None:
        self._table = KeyedTable(spark, folder, ["month"])
        self._businesses = materialize(businesses, "businesses")

    def rebuild(self, orders: DataFrame) -> None:
        """Recompute all months and overwrite the table."""
        self._table.replace(_aggregate_monthly_totals(self._counted(orders)))

    def restate(self, orders: DataFrame, merge: MergeResult) -> DataFrame:
        """Recompute only the merged orders' old and new months, and return before and after metrics for all months.

        Distinct customer counts are not additive, so each affected month is recomputed from ``orders``.
        """
        before_df = self._table.read()
        affected_months = (
            self._counted(merge.replaced.unionByName(merge.written))
            .select("month")
            .distinct()
        )
        totals = _aggregate_monthly_totals(
            self._counted(
                orders.filter(build_partition_filter(affected_months, "month"))
            )
        )
        self._table.upsert(zero_fill(affected_months, totals))

        old_df, new_df = (
            df.withColumnsRenamed(
                {name: f"{name}_{suffix}" for name in _METRIC_COLUMNS}
            )
            for suffix, df in (("before", before_df), ("after", self._table.read()))
        )
        return (
            old_df.join(new_df, "month", "full")
            .fillna(0)
            .filter("customers_before + customers_after > 0")
            .select(
                month_label("month").alias("period_label"),
                *(
                    f"{name}_{suffix}"
                    for name in _METRIC_COLUMNS
                    for suffix in ("before", "after")
                ),
                expr(
                    " or ".join(
                        f"{name}_before != {name}_after" for name in _METRIC_COLUMNS
                    )
                ).alias("restated"),
            )
        )

    def _counted(self, orders: DataFrame) -> DataFrame:
        earned_orders = orders.filter(
            "earned is not null and customer_id_std is not null"
        )
        return lookup_join(
            earned_orders, self._businesses, "customer_id_std", "left_anti"
        )


def _to_stored_schema(orders: DataFrame) -> DataFrame:
    return conform_to_schema(
        orders.withColumn("month", month_start(col("earned").cast("date"))),
        _STORED_SCHEMA,
    )


def _aggregate_monthly_totals(eligible_orders: DataFrame) -> DataFrame:
    return eligible_orders.groupBy("month").agg(
        F.sum("total_num").alias("revenue"),
        F.sum("collections").alias("collections"),
        count_distinct("customer_id_std").alias("customers"),
    )
