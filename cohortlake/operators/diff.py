"""Compare two versions of a table, ignoring row order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from cohortlake.functions.numbers import number

# Numbers are considered equal when they match to this many decimal places.
DECIMALS = 6


class ColumnChanges(NamedTuple):
    """Column differences between a table and its baseline."""

    shared: list[str]
    missing: list[str]
    extra: list[str]
    reordered: bool


def diff_columns(baseline: Sequence[str], current: Sequence[str]) -> ColumnChanges:
    """Compare two lists of column names."""
    shared = [name for name in baseline if name in current]
    return ColumnChanges(
        shared,
        missing=[name for name in baseline if name not in current],
        extra=[name for name in current if name not in baseline],
        reordered=shared != [name for name in current if name in baseline],
    )


def diff_rows(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose counts differ, with the difference in ``only_baseline`` or ``only_current``.

    A signed count per row covers both directions in one shuffle, and duplicates are combined map-side.
    """

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
        projection = (
            F.round(name, DECIMALS).alias(name) if name in float_cols else name
            for name in columns
        )
        return df.select(*projection, lit(sign).alias("_sign"))

    combined = with_sign(baseline, -1).unionByName(with_sign(current, 1))
    net_counts = combined.groupBy(*columns).agg(F.sum("_sign").alias("_surplus"))
    diff_cols = {
        "only_baseline": expr("greatest(-_surplus, 0)"),
        "only_current": expr("greatest(_surplus, 0)"),
    }
    return net_counts.filter("_surplus != 0").withColumns(diff_cols).drop("_surplus")


def diff_by_key(baseline: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Compare two string-typed tables on a unique ``key``, returning a ``tally`` per ``finding`` and ``column_name``.

    Findings cover row counts, unmatched rows, missing and extra columns, and value mismatches per shared column.
    """
    column_changes = diff_columns(baseline.columns, current.columns)
    old, new = col("old"), col("new")
    record = struct("*")
    joined = baseline.select(key, record.alias("old")).join(
        current.select(key, record.alias("new")), key, "full"
    )
    value_cols = [name for name in column_changes.shared if name != key]
    matched = old.isNotNull() & new.isNotNull()
    metrics = [
        ("baseline_rows", key, F.count(old)),
        ("current_rows", key, F.count(new)),
        ("only_baseline", key, count_if(new.isNull())),
        ("only_current", key, count_if(old.isNull())),
        *(("missing_column", name, lit(1)) for name in column_changes.missing),
        *(("extra_column", name, lit(1)) for name in column_changes.extra),
        *(
            (
                "cell_mismatch",
                name,
                count_if(matched & ~_values_match(old[name], new[name])),
            )
            for name in value_cols
        ),
    ]
    findings = (
        struct(
            lit(finding).alias("finding"),
            lit(name).alias("column_name"),
            count.cast("bigint").alias("tally"),
        )
        for finding, name, count in metrics
    )
    return joined.agg(array(*findings).alias("findings")).select(inline("findings"))


def _values_match(left: Column, right: Column) -> Column:
    """Compare values as strings or as numbers within tolerance: null equals the empty string, and ``3`` equals ``3.0``."""
    left, right = (coalesce(column.cast("string"), lit("")) for column in (left, right))
    abs_diff = F.abs(number(left, "decimal(37,27)") - number(right, "decimal(37,27)"))
    return (left == right) | coalesce(abs_diff <= expr(f"1E-{DECIMALS}BD"), lit(False))
