"""Data quality checks on the raw exports: column profiles, parse failures and dropped-row audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when
from pyspark.sql.types import BooleanType, DateType

from cohortlake.functions.casts import strict_cast
from cohortlake.functions.dates import (
    MAX_PARSE_FAILURE_PCT,
    is_populated,
    parse_time,
    detect_time_format,
)
from cohortlake.functions.numbers import MONEY, number, percent
from cohortlake.functions.text import has_text
from cohortlake.operators.shaping import aggregate_rows, union_all
from cohortlake.plans.customers import build_name_lookup
from cohortlake.plans.invoices import parse_invoices, with_payers
from cohortlake.plans.items import parse_lines
from cohortlake.plans.orders import parse_orders
from cohortlake.plans.sales import KEPT, with_cycle_days, build_ledger
from cohortlake.plans.tables import Star
from cohortlake.rules import LEGACY_SOURCE, ORDER
from cohortlake.sources.exports import (
    ALL_EXPORTS,
    INVOICES,
    ITEMS,
    LEGACY_ORDERS,
    ORDERS,
    Exports,
)


def profile_columns(exports: Exports) -> DataFrame:
    """Count rows, non-empty values and characters per column, for validating a copy of the exports."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        agg_exprs = [
            {
                "table_name": f"'{table_name}'",
                "column_name": f"'{column}'",
                "row_count": "count(*)",
                "filled": f"count_if(string({column}) != '')",
                "characters": f"coalesce(sum(length({column})), 0)",
            }
            for column in df.columns
        ]
        return aggregate_rows(df, agg_exprs)

    return union_all(
        profile_table(export.name, exports.read(export)) for export in ALL_EXPORTS
    )


def profile_date_strings(exports: Exports) -> DataFrame:
    """Return each distinct date string with its parsed value, format and count. Each is parsed only once."""
    values_df = union_all(
        exports.read(export).select(explode(array(*export.times)).alias("raw_text"))
        for export in ALL_EXPORTS
    )
    counts_df = values_df.dropna().groupBy("raw_text").agg(count("*").alias("cells"))
    parsed_df = counts_df.withColumn("parsed", parse_time(counts_df.raw_text))
    return parsed_df.select(
        "raw_text",
        "parsed",
        detect_time_format(parsed_df.raw_text, parsed_df.parsed).alias("text_form"),
        "cells",
    )


def unpivot_date_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the date ``columns`` into ``column_name`` and ``cell``. Supports streaming DataFrames."""
    return df.unpivot(list(keep), list(columns), "column_name", "cell")


def count_unparseable_dates(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count populated (``filled``) and unparseable (``lost``) dates per group and column.

    Expects the output of ``unpivot_date_columns``.
    """
    populated = count_if(is_populated(df.cell))
    parsed = count(parse_time(df.cell))
    return df.groupBy(*group_cols, "column_name").agg(
        populated.alias("filled"), (populated - parsed).alias("lost")
    )


def date_parse_loss(exports: Exports) -> DataFrame:
    """Return the parse failure rate per date column. A spike indicates a format change in the POS system."""
    unpivoted_dfs = [
        unpivot_date_columns(exports.read(export), export.times).withColumn(
            "table_name", lit(export.name)
        )
        for export in ALL_EXPORTS
    ]
    # Add a placeholder row per column so that the columns of an empty export still appear in the result.
    columns = [
        (export.name, column) for export in ALL_EXPORTS for column in export.times
    ]
    unpivoted_dfs.append(
        exports.spark.sql(
            f"values {', '.join(map(str, columns))} as (table_name, column_name)"
        )
    )
    counts_df = count_unparseable_dates(union_all(unpivoted_dfs), ["table_name"])
    exceeds_threshold = counts_df.lost * 100 > counts_df.filled * MAX_PARSE_FAILURE_PCT
    return counts_df.withColumns(
        {
            "lost_pct": percent(counts_df.lost, counts_df.filled),
            "warn": exceeds_threshold,
        }
    )


def cast_loss(exports: Exports) -> DataFrame:
    """Count the order values that strict casts would turn into null. The conform step parses them leniently."""
    casts = {
        "ready_by": ("date", strict_cast(col("ready_by"), DateType())),
        "paid": ("boolean", strict_cast(col("paid"), BooleanType())),
        "delivery": ("boolean", strict_cast(col("delivery"), BooleanType())),
        "pieces": (
            "smallint",
            number(col("pieces"), "decimal(10,0)").try_cast("smallint"),
        ),
        "total": ("decimal", number(col("total"), MONEY)),
    }
    failure_flags = [
        when(has_text(col(name)), cast.isNull()).alias(name)
        for name, (_, cast) in casts.items()
    ]

    def count_cast_failures(table_name: str, df: DataFrame) -> DataFrame:
        agg_exprs = [
            {
                "table_name": f"'{table_name}'",
                "column_name": f"'{name}'",
                "target_type": f"'{target_type}'",
                "row_count": "count(*)",
                "meaningful": f"count({name})",
                "lost": f"count_if({name})",
            }
            for name, (target_type, _) in casts.items()
        ]
        return aggregate_rows(df.select(failure_flags), agg_exprs)

    counts_df = union_all(
        count_cast_failures(export.name, exports.read(export))
        for export in (ORDERS, LEGACY_ORDERS)
    )
    return counts_df.withColumn(
        "lost_pct", percent(counts_df.lost, counts_df.row_count)
    )


def row_drop_audit(exports: Exports, star: Star) -> DataFrame:
    """Count raw order, invoice and item rows and sum their amounts by outcome: ``kept`` or the drop reason."""
    payments_df = with_payers(
        parse_invoices(exports.invoices, star.rules),
        build_name_lookup(exports.customers),
    )
    ledger_df = build_ledger(
        with_cycle_days(parse_orders(exports.orders, exports.legacy, star.rules)),
        payments_df,
        star.customers,
    )
    is_order = ledger_df.transaction_type == ORDER
    order_table = when(
        ledger_df.source_system == LEGACY_SOURCE, LEGACY_ORDERS.name
    ).otherwise(ORDERS.name)
    transactions_df = ledger_df.select(
        when(is_order, order_table).otherwise(INVOICES.name).alias("table_name"),
        "outcome",
        when(is_order, ledger_df.total_num)
        .otherwise(ledger_df.collections)
        .alias("total"),
    )
    lines_df = parse_lines(exports.items, star.rules).selectExpr(
        f"'{ITEMS.name}' as table_name",
        f"if(store_std is null, 'unknown_store', '{KEPT}') as outcome",
        "total",
    )
    return (
        transactions_df.unionByName(lines_df)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"), F.sum("total").alias("amount"))
    )
