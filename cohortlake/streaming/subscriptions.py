"""Streaming job that updates customers' subscription coverage periods as invoices arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cohortlake.plans.customers import build_name_lookup
from cohortlake.plans.invoices import (
    build_subscription_coverage,
    merge_subscription_periods,
    parse_invoices,
)
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.session import materialize
from cohortlake.sources.versions import KeyedTable, build_partition_filter
from cohortlake.streaming.runtime import start_update_stream


class SubscriptionPeriods:
    """Maintain merged subscription coverage periods.

    The streaming state holds coverage per payer and calendar slot, which is independent of invoice arrival order.
    Each micro-batch merges the slots of the affected customers and replaces all their periods, so a late-arriving
    invoice can extend a period backward or bridge two periods. Slots are hash-partitioned by customer into ``buckets``
    partitions, and a micro-batch reads only the affected ones. The bucket count must not change for an existing
    ``base_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rules: Rules = DEFAULT_RULES,
        buckets: int = 32,
    ) -> None:
        self._folder = base_dir
        self._rules = rules
        self._buckets = buckets
        self._cover = KeyedTable(
            spark, f"{base_dir}/cover", ["name_key", "slot"], partition_by="bucket"
        )
        self._periods = KeyedTable(spark, f"{base_dir}/periods", ["customer_id_std"])

    def start(
        self, invoices: DataFrame, customer_export: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start updating coverage periods from a stream of raw invoice rows."""
        name_lookup = materialize(build_name_lookup(customer_export), "names")
        coverage = build_subscription_coverage(
            parse_invoices(invoices, self._rules), "name_key", self._rules
        )
        return start_update_stream(
            coverage,
            self._folder,
            lambda batch_df: self._merge(batch_df, name_lookup),
            every,
        )

    def _merge(self, batch_df: DataFrame, name_lookup: DataFrame) -> None:
        updates = batch_df.join(
            name_lookup.select("name_key", "customer_id_std"), "name_key"
        )
        bucket = pmod(xxhash64("customer_id_std"), lit(self._buckets))
        upserted = self._cover.upsert(updates.withColumn("bucket", bucket))
        affected_coverage = self._cover.read().filter(
            build_partition_filter(upserted, "bucket")
        )
        self._periods.upsert(
            merge_subscription_periods(
                affected_coverage.join(upserted, "customer_id_std", "left_semi")
            )
        )

    def read(self, as_of: date) -> DataFrame:
        """Return all periods, with ``is_running`` flagging those active at the start of the ``as_of`` day."""
        is_running = expr(f"timestamp_ntz'{as_of}' between valid_from and valid_until")
        return self._periods.read().withColumn("is_running", is_running)
