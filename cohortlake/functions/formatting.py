"""Display formatting for metrics and periods. Numbers use half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    format_number,
    lit,
    substring,
    translate,
    when,
)

CURRENCY = "currency"
PERCENTAGE = "percentage"
RATIO = "ratio"
COUNT = "count"


def format_metric(value: Column, metric_type: Column, currency: str) -> Column:
    """Format a metric as currency (``Dhs 1,250``), percentage (0.25 as ``25.0%``), ratio (``4.2``) or count (``1,250``)."""
    return (
        when(
            metric_type == CURRENCY,
            concat(lit(f"{currency} "), format_number(value, 0)),
        )
        .when(
            metric_type == PERCENTAGE, concat(format_number(value * 100, 1), lit("%"))
        )
        .when(metric_type == RATIO, format_number(value, 1))
        .otherwise(format_number(value, 0))
    )


def format_days(value: Column) -> Column:
    """Format a duration in days, e.g. ``3.2 days``."""
    return concat(format_number(value, 1), lit(" days"))


def format_decimals(value: Column, decimals: Column | int) -> Column:
    """Format a number with thousands separators; the number of decimal places can be a column or an integer."""
    return call_function("format_number", value, lit(decimals))


def format_signed(value: Column, decimals: Column | int) -> Column:
    """Format a number with an explicit sign, e.g. ``+2.5``."""
    return concat(
        when(value < 0, "-").otherwise("+"), format_decimals(F.abs(value), decimals)
    )


def format_period(label: Column) -> Column:
    """Format a period label for display: ``2025-02`` as ``Feb 2025``, and ``2026-W07`` as ``26W07``."""
    week = translate(substring(label, 3, 6), "-", "")
    return when(label.contains("W"), week).otherwise(
        date_format(label.try_cast("date"), "MMM yyyy")
    )
