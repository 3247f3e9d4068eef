"""Joins of large, skewed tables against tables with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct

from cohortlake.session import materialize

# Limits on the number of narrow rows in a task's hash table and the number of ids broadcast to executors.
MAX_HASH_JOIN_ROWS = 1_000_000
MAX_BROADCAST_IDS = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to a ``lookup_df`` with a bounded number of rows per key.

    The plan does not depend on data size, and building it triggers no jobs. Spark broadcasts a side that is small
    enough and otherwise splits skewed partitions across tasks. Skew splitting only applies when both inputs come
    directly from the join's own shuffle, which is not the case if ``lookup_df`` was just grouped by the same key.
    Wrapping the join keys in a struct forces that shuffle.

    The join keys must have the same types on both sides. Null keys never match.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_struct = struct(*keys)
    keyed_lookup = (
        lookup_df.dropna(subset=keys).withColumn("_lookup_key", key_struct).drop(*keys)
    )
    return df.join(keyed_lookup, key_struct == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def hint_hash_join(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a shuffle hash join on a narrow table with unique keys, so ``lookup_join`` does not sort the other side.

    Hash tables cannot spill, so the hint is skipped if ``row_count`` is too large for the shuffle partition count.
    """
    num_partitions = int(
        lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lookup_df.hint("shuffle_hash")
        if row_count <= MAX_HASH_JOIN_ROWS * num_partitions
        else lookup_df
    )


def materialize_distinct_ids(ids: DataFrame, label: str) -> DataFrame:
    """Deduplicate, materialize and count ``ids``, so a small set can be broadcast to avoid a shuffle.

    Spark estimates a filtered table at its unfiltered size and only corrects this after shuffling both sides of the
    join. Falls back to a shuffle join if the set is large or broadcast joins are disabled in the session.
    """
    id_df = materialize(ids.distinct(), label)
    count = id_df.count()
    broadcast_disabled = ids.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        hint_hash_join(id_df, count)
        if broadcast_disabled or count > MAX_BROADCAST_IDS
        else broadcast(id_df)
    )


def flag_members(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's key exists in ``members``."""
    member_keys = members.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, member_keys, key).fillna({flag_col: False})


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``updates`` plus the ``target`` rows that have no matching key in ``updates``."""
    return lookup_join(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )
