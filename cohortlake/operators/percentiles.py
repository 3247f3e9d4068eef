"""Exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, max_by

# Values within about 0.1% share a bin; the full decimal(22,2) range needs fewer than 100,000 bins.
_BINS_PER_LOG_UNIT = 1000


def exact_percentile(
    df: DataFrame, value_col: str, percent: int, by: Sequence[str], weight: str
) -> DataFrame:
    """Return each group's ``percentile`` of ``value_col`` and ``top_weight``, the total ``weight`` at or above it.

    The percentile is linearly interpolated at ``percent``% of the way from the first sorted position to the last.
    ``value_col`` must hold monetary amounts or integers; decimal arithmetic avoids rounding error. Up to two rows per
    group are broadcast, so ``by`` must have low cardinality, such as reporting periods.

    Spark's ``percentile`` holds every distinct value of a group in one task's memory. This instead counts rows per
    logarithmic bin, finds the one or two bins containing the target rank, and sorts only their distinct values.
    """
    binned = df.filter(f"{value_col} is not null").selectExpr(
        *by,
        f"cast({value_col} as decimal(22,2)) as _value",
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BINS_PER_LOG_UNIT}) as _bin",
        f"{weight} as _weight",
    )
    aggregations = [count("*").alias("_rows"), F.sum("_weight").alias("_weight")]
    partition_by = f"partition by {', '.join(by)}"
    contains_target_rank = "_rows_below <= (_hundredths + 99) div 100 and _hundredths div 100 < _rows_below + _rows"

    target_bins = (
        binned.groupBy(*by, "_bin")
        .agg(*aggregations)
        .selectExpr(
            "*",
            f"sum(_rows) over ({partition_by} order by _bin) - _rows as _rows_below",
            f"sum(_weight) over ({partition_by} order by _bin desc) as _top_weight",
            f"(sum(_rows) over ({partition_by}) - 1) * {percent} as _hundredths",
        )
        .filter(contains_target_rank)
        .drop("_rows", "_weight")
    )
    cumulative_cols = {
        "_rows_below": expr(
            f"_rows_below + sum(_rows) over ({partition_by}, _bin order by _value) - _rows"
        ),
        "_top_weight": expr(
            f"_top_weight - sum(_weight) over ({partition_by}, _bin order by _value) + _weight"
        ),
    }
    fraction = "cast(max(_hundredths) % 100 as decimal(2,0)) * 0.01"
    return (
        binned.join(broadcast(target_bins), [*by, "_bin"])
        .groupBy(*target_bins.columns, "_value")
        .agg(*aggregations)
        .repartition(*by)
        .withColumns(cumulative_cols)
        .filter(contains_target_rank)
        .groupBy(*by)
        .agg(
            expr(
                f"min(_value) + (max(_value) - min(_value)) * {fraction} as percentile"
            ),
            max_by("_top_weight", "_value").alias("top_weight"),
        )
    )
