"""Streaming job that appends to the line-item fact table as item files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from cohortlake.functions.dates import month_label
from cohortlake.plans.customers import get_business_accounts
from cohortlake.plans.items import items, parse_lines, with_business_flag
from cohortlake.plans.tables import ITEMS
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.streaming.runtime import build_checkpointed_writer


class ItemFacts:
    """Maintain the items table. Spark's file sink logs each batch's files, which gives exactly-once writes."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._rules = rules

    def start(
        self,
        line_items: DataFrame,
        customer_export: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting a stream of raw line items, using the same transformations as the batch build."""
        flagged = with_business_flag(
            parse_lines(line_items, self._rules), get_business_accounts(customer_export)
        )
        conformed = items(flagged, self._rules)
        return (
            build_checkpointed_writer(conformed, self._folder, every)
            .format("parquet")
            .start(f"{self._folder}/items")
        )

    def read(self) -> DataFrame:
        """Return all line items written so far."""
        return self._spark.read.schema(ITEMS.schema).parquet(f"{self._folder}/items")

    def summary(self) -> DataFrame:
        """Aggregate line counts, quantity and revenue by month, store, category and service type."""
        totals = (
            self.read()
            .groupBy("item_cohort_month", "store_std", "item_category", "service_type")
            .agg(
                count("*").alias("line_count"),
                count_if("is_business").alias("business_lines"),
                F.sum("quantity").alias("items_total"),
                F.sum("total").alias("revenue"),
            )
        )
        label = coalesce(month_label("item_cohort_month"), lit("unknown"))
        return totals.select(label.alias("month_label"), *totals.columns[1:])
