"""Ranks and running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from cohortlake.session import materialize


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total in ``order`` (``<name>``) and a group total (``<name>_total``) for each non-null amount.

    An amount of 1 produces row numbers. ``order`` must have no ties within a group, and ``by`` must have no nulls.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned evenly, and each
    partition is summed independently and offset by the total of the preceding ones. Range boundaries are sampled, so
    the partitioned rows are materialized to ensure both steps see the same partitioning.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_keys = [*by, "_range"]

    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *range_keys,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in amounts
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
        )
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, range_keys).withColumns(running_totals).drop("_range")
    )


def sort_with_salting(
    df: DataFrame, order: Sequence[Column | str], chunk_size: int = 100
) -> DataFrame:
    """Sort by ``order`` into evenly sized partitions, even when many rows are duplicates.

    A plain sort sends all identical rows to one task. Instead, duplicates are counted, split into salted chunks that
    can be sorted like any other rows, and exploded back afterwards.
    """
    chunks = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .selectExpr("*", f"explode(sequence(0, _copies - 1, {chunk_size})) as _first")
    )
    sorted_df = chunks.repartitionByRange(*order, "_first").sortWithinPartitions(*order)
    return sorted_df.selectExpr(
        "*", f"explode(sequence(1, least(_copies - _first, {chunk_size})))"
    ).select(df.columns)


def top_n_per_group(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group is never sorted in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
