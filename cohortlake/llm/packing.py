"""Hierarchical best-fit bin packing of document pieces into training sequences, with bounded work per tree node."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohortlake.llm.runtime import prepare, get_unused_column_name
from cohortlake.session import materialize


@dataclass(frozen=True)
class PackingSettings:
    """Settings for the sequence length and the shape of the packing tree.

    Each leaf packs about ``group_items`` pieces. Bins with a fill ratio of at least ``nearly_full`` are final. Of the
    rest, each node promotes the emptiest ``group_items / fan_in`` to its parent, which repacks the bins from all its
    children as items, so work per node is independent of corpus size. The remaining bins are finalized as is, with
    negligible waste: best fit leaves at most one bin per node half empty, and every merge requires such a bin.
    """

    capacity: int = 2048
    nearly_full: float = 0.99
    group_items: int = 65536
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and group_items"
            )


def pack(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Only the ``length`` column is read, and only lengths are shuffled up the tree. Every row is packed, including
    duplicates; ties are broken by input order. Rows whose length is null, negative or over capacity get nulls.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input returns an empty result.
    """
    prepare(pieces.sparkSession)
    item_col = get_unused_column_name(pieces, "item")
    pieces_with_ids = pieces.drop("sequence_id", "offset").withColumn(
        item_col, monotonically_increasing_id()
    )
    # Materialize so that the generated ids are stable across task retries.
    pieces = materialize(pieces_with_ids, "pieces")
    num_groups = max(1, math.ceil(pieces.count() / settings.group_items))
    items = pieces.filter(col("length").between(0, settings.capacity)).select(
        pmod(xxhash64(item_col), lit(num_groups)).alias("node"),
        col(item_col).alias("item"),
        col("length").cast("long").alias("length"),
    )
    assignments = _assign_bins(items, num_groups, settings).toDF(
        item_col, "sequence_id", "offset"
    )
    return pieces.join(assignments, item_col, "left").drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.filter("sequence_id is not null")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign items in order to the fullest bin that fits. Return each item's bin (its first item's index) and offset."""
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_index, length in enumerate(lengths):
        best_index = bisect.bisect_left(free_spaces, length)
        if best_index == len(free_spaces):
            bin_id, free_space = item_index, capacity
        else:
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _assign_bins(
    items: DataFrame, num_nodes: int, settings: PackingSettings
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item`` at one tree level. A bin's id is its first item's id."""

    def pack_node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), settings.capacity)
        bin_loads = np.bincount(bins, lengths, len(lengths)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_loads > 0) & (bin_loads < settings.nearly_full * settings.capacity)
        )
        promoted = underfull[np.argsort(bin_loads[underfull], kind="stable")][
            : settings.group_items // settings.fan_in
        ]
        residual = np.zeros_like(bin_loads)
        residual[promoted] = bin_loads[promoted]
        columns = [
            table["node"],
            table["item"],
            table["item"].take(bins),
            offsets,
            residual,
        ]
        return pa.table(columns, names=["node", "item", "bin", "offset", "residual"])

    assignments = items.groupBy("node").applyInArrow(
        pack_node, "node long, item long, bin long, offset long, residual long"
    )
    if num_nodes == 1:
        return assignments.select("item", "bin", "offset")
    assignments = materialize(assignments, "bins")
    residuals = assignments.filter("residual > 0").selectExpr(
        f"node div {settings.fan_in}", "bin", "residual"
    )
    merged = _assign_bins(
        residuals.toDF("node", "item", "length"),
        math.ceil(num_nodes / settings.fan_in),
        settings,
    )
    return assignments.join(
        merged.toDF("bin", "parent", "shift"), "bin", "left"
    ).selectExpr(
        "item", "coalesce(parent, bin) as bin", "offset + coalesce(shift, 0) as offset"
    )
