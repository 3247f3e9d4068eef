"""Customer history (SCD Type 2) that preserves previous routes, stores and business status across refreshes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cohortlake.operators.shaping import conform_to_schema
from cohortlake.plans.customers import parse_customers
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.sources.versions import KeyedTable

TRACKED_COLUMNS = (
    "customer_name",
    "store_std",
    "signed_up_date",
    "route_no",
    "is_business",
)

_HISTORY_SCHEMA = """customer_id bigint, valid_from date, valid_to date, end_reason string, customer_name string,
    store_std string, signed_up_date date, route_no int, is_business boolean"""


class CustomerHistory:
    """SCD Type 2 table with one row per customer version. ``valid_to`` is null until a snapshot closes the version."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._table = KeyedTable(spark, folder, ["customer_id", "valid_from"])
        self._rules = rules

    def apply(self, snapshot_df: DataFrame, as_of: date) -> None:
        """Merge a full customer snapshot taken on ``as_of``, writing only the versions that change.

        A new customer opens a version, a missing customer closes one, and a changed customer does both. Reapplying a
        snapshot is idempotent, and a second snapshot for the same date corrects that date's versions. Rows without
        a customer ID are ignored. A snapshot older than the latest recorded change raises ``ValueError``.
        """
        history = self.read()
        (latest_date,) = history.selectExpr(
            "max(greatest(valid_from, valid_to))"
        ).first()
        if latest_date is not None and as_of < latest_date:
            raise ValueError(
                f"the history already reaches {latest_date}; a download of {as_of} comes too late"
            )

        customers = parse_customers(snapshot_df, self._rules).withColumnRenamed(
            "customer_id_raw", "customer_id"
        )
        incoming = (
            customers.dropna(subset="customer_id")
            .groupBy("customer_id")
            .agg(F.max(struct(*TRACKED_COLUMNS)).alias("now"))
        )
        current = history.filter("valid_to is null").select(
            "customer_id", "valid_from", struct(*TRACKED_COLUMNS).alias("was")
        )
        changes = current.join(incoming, "customer_id", "full").filter(
            "not (was <=> now)"
        )
        reason_expr = "if(now is null, 'removed', 'changed')"
        closed_expr = f"struct(valid_from, date'{as_of}' as valid_to, {reason_expr} as end_reason, was as tracked)"
        opened_expr = f"struct(date'{as_of}' as valid_from, null as valid_to, null as end_reason, now as tracked)"
        versions = changes.selectExpr(
            "customer_id", f"inline(array({closed_expr}, {opened_expr}))"
        )
        updates = versions.filter(
            "tracked is not null and not (end_reason <=> 'changed' and valid_from = valid_to)"
        )
        self._table.upsert(
            conform_to_schema(updates.select("*", "tracked.*"), _HISTORY_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return all customer versions, or an empty DataFrame if the table does not exist yet."""
        return (
            self._table.read()
            if self._table.exists()
            else self._table.spark.createDataFrame([], _HISTORY_SCHEMA).limit(0)
        )
