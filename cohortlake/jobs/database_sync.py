"""Reload the analytics tables in a SQL database from the staged files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortlake.jobs.contacts import encrypt_contacts, require_secret
from cohortlake.jobs.warehouse import StagedTables
from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.plans import tables
from cohortlake.plans.tables import Table
from cohortlake.session import materialize, map_concurrently
from cohortlake.sources.database import Database, quoted

log = logging.getLogger(__name__)

# The staged tables that each derived table depends on.
_UPSTREAM_TABLES = {
    tables.ORDER_LOOKUP: {tables.SALES},
    tables.INSIGHTS: {tables.SALES, tables.ITEMS, tables.CUSTOMER_QUALITY},
}

# Per-table flag expressions and name columns, counted to verify that booleans and nulls were loaded correctly.
_FLAG_EXPRESSIONS = {
    tables.CALENDAR: '"is_current_month"',
    tables.CUSTOMERS: '"is_business"',
    tables.SALES: '"paid"',
    tables.ITEMS: '"express"',
    tables.CUSTOMER_QUALITY: '"is_multi_service"',
    tables.ORDER_LOOKUP: '"is_subscription_service"',
    tables.INSIGHTS: "\"sentiment\" like 'positive'",
}
_NAME_COLUMNS = {tables.CUSTOMERS: "customer_name", tables.ITEMS: "item_name"}


def sync(
    staged: StagedTables, database: Database, secret: str, with_insights: bool = True
) -> dict[Table, int]:
    """Reload every table whose staged inputs exist and return the row counts. Each table is reloaded atomically.

    Phone numbers and email addresses are encrypted with ``secret`` before they leave Spark. If the secret is missing,
    no table is modified.
    """
    require_secret(secret)
    missing = set(staged.missing())
    for table in missing:
        log.warning(
            "%s is not staged in %s; skipping it and what rests on it",
            table.name,
            staged.path,
        )
    requested_tables = [
        table
        for table in tables.PUBLISHED
        if with_insights or table is not tables.INSIGHTS
    ]

    def reload_table(table: Table) -> int:
        df = staged.table(table)
        if table is tables.CUSTOMERS:
            df = encrypt_contacts(df, secret)
        if table in _UPSTREAM_TABLES:
            df = materialize(df, table.name)
        return database.reload(table.name, df, table.key)

    available_tables = [
        table
        for table in requested_tables
        if missing.isdisjoint(_UPSTREAM_TABLES.get(table, {table}))
    ]
    row_counts = map_concurrently(staged.spark, reload_table, available_tables)
    log.info(
        "database reloaded: %s",
        ", ".join(f"{count} {table.name}" for table, count in row_counts.items()),
    )
    return row_counts


def query_database_totals(
    database: Database, loaded_tables: Sequence[Table] = tables.PUBLISHED
) -> DataFrame:
    """Return each table's row count, total amount, flagged row count and null name count, computed in the database."""

    def count_where(condition: str) -> str:
        return f"coalesce(sum(case when {condition} then 1 else 0 end), 0)"

    def query_totals(table: Table) -> DataFrame:
        metrics = {
            "row_count": "count(*)",
            "flagged": count_where(_FLAG_EXPRESSIONS[table]),
        }
        if table.amount:
            metrics["amount"] = (
                f"coalesce(sum(cast({quoted(table.amount)} as decimal(22,2))), 0)"
            )
        if table in _NAME_COLUMNS:
            metrics["null_names"] = count_where(
                f"{quoted(_NAME_COLUMNS[table])} is null"
            )
        columns = ", ".join(
            f"{expr} as {quoted(name)}" for name, expr in metrics.items()
        )
        return database.query(f"select {columns} from {table.name}").withColumn(
            "table_name", lit(table.name)
        )

    return conform_to_schema(
        union_all(map(query_totals, loaded_tables)),
        "table_name string, row_count bigint, amount decimal(22,2), flagged bigint, null_names bigint",
    )
