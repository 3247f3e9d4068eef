"""Merge time intervals and filter rows that fall within them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
)

from cohortlake.operators.joins import lookup_join


def time_slot(timestamp: Column, slot_days: int) -> Column:
    """Return the index of the calendar slot of length ``slot_days`` that contains a wall-clock timestamp."""
    return floor(unix_date(timestamp.cast("date")) / slot_days)


def aggregate_slot_intervals(
    events: DataFrame, key: str, time_col: str, validity_days: int
) -> DataFrame:
    """Aggregate events, each valid for ``validity_days``, into one interval per key and ``slot`` of that length.

    Events in the same slot always overlap, so a plain aggregation can merge them, including map-side and in
    streaming queries. Each key gets at most one interval per slot, regardless of its event count.
    """
    return (
        events.groupBy(key, time_slot(col(time_col), validity_days).alias("slot"))
        .agg(
            F.min(time_col).alias("valid_from"),
            (F.max(time_col) + make_dt_interval(lit(validity_days))).alias(
                "valid_until"
            ),
            count("*").alias("events"),
        )
        .filter(col("valid_from").isNotNull())
    )


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Transitively merge each key's overlapping or touching intervals and sum their ``events``.

    All intervals for a key are sorted in one task; ``aggregate_slot_intervals`` keeps their number small.
    """
    window = Window.partitionBy(key).orderBy("valid_from", "valid_until")
    prev_max_end = F.max("valid_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_after_gap", col("valid_from") > prev_max_end)
        .withColumn("_island", count_if("_after_gap").over(window))
        .groupBy(key, "_island")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_until").alias("valid_until"),
            F.sum("events").alias("events"),
        )
        .drop("_island")
    )


def filter_within_intervals(
    df: DataFrame, time_col: str, intervals: DataFrame, key: str, slot_days: int
) -> DataFrame:
    """Return rows whose ``time_col`` falls within one of their key's merged intervals, bounds inclusive.

    Joining on key and calendar slot compares each row only with the intervals that overlap its slot: at most two,
    provided no interval is shorter than ``slot_days``.
    """
    start = col("valid_from")
    end = col("valid_until")
    slots = explode(sequence(time_slot(start, slot_days), time_slot(end, slot_days)))
    slot_intervals = intervals.select(key, start, end, slots.alias("_slot"))
    probe_df = df.withColumn("_slot", time_slot(col(time_col), slot_days))
    return (
        lookup_join(probe_df, slot_intervals, [key, "_slot"], "inner")
        .filter(col(time_col).between(start, end))
        .select(df.columns)
    )
