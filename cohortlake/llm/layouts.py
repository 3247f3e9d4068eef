"""Detect each host's layouts by clustering the DOM outlines (structure without text) of all its pages."""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.page_tree import parse_page
from cohortlake.llm.wrappers import MIN_SIMILARITY, Slot, match_trees, build_outline
from cohortlake.operators.joins import lookup_join
from cohortlake.session import materialize

_OUTLINES_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "page": pa.int64(),
        "content": pa.int64(),
        "outline": pa.string(),
    }
)
_LAYOUTS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("host", "kind", "layout", "pages", "bundle")}
)


@dataclass(slots=True, eq=False)
class _LayoutCluster:
    """A cluster of outlines similar to a representative ``model`` with ``slots`` nodes; ``kinds`` holds their hashes."""

    model: Slot
    slots: int
    kinds: list[int] = field(default_factory=list)
    pages: int = 0
    varied: bool = False


def find_layouts(pages_df: DataFrame, enough: int) -> tuple[DataFrame, DataFrame]:
    """Cluster rows of ``host``, ``page`` and ``html`` by layout; return dominant layout sizes and per-page overrides.

    The first DataFrame holds ``usual_pages``, the page count of each host's largest layout. The second has one row per
    ``page`` that must be partitioned separately, with its ``layout`` and that layout's page count (``pages``).
    Clusters with fewer than ``enough`` pages are merged into the most similar layout and share a ``bundle`` key to stay
    co-located. Clusters containing only duplicates of one page are also merged into the most similar layout. Only a
    host's distinct outlines are shuffled to a single task.
    """
    outlines_df = pages_df.select("host", "page", "html").mapInArrow(
        _extract_outlines, from_arrow_schema(_OUTLINES_SCHEMA)
    )
    outlines_df = materialize(
        outlines_df.withColumn("kind", xxhash64("host", "outline")), "outlines"
    )
    outline_stats_df = (
        outlines_df.groupBy("host", "kind", "outline")
        .agg(
            count("*").alias("pages"),
            (F.min("content") != F.max("content")).alias("varied"),
        )
        .repartition("host")
        .sortWithinPartitions("host", desc("pages"), "kind")
    )
    layouts_df = outline_stats_df.mapInArrow(
        functools.partial(_assign_layouts, enough=enough),
        from_arrow_schema(_LAYOUTS_SCHEMA),
    )
    layouts_df = materialize(layouts_df, "layouts")
    is_dominant = col("layout").isNull() & col("bundle").isNull()
    overrides_df = lookup_join(
        outlines_df.select("page", "kind"),
        layouts_df.where(~is_dominant).drop("host"),
        "kind",
        "inner",
    ).drop("kind")
    return (
        layouts_df.where(is_dominant)
        .groupBy("host")
        .agg(F.max("pages").alias("usual_pages")),
        materialize(overrides_df.dropDuplicates(["page"]), "unusual-pages"),
    )


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [page | _describe_page(page["html"]) for page in batch.to_pylist()],
            _OUTLINES_SCHEMA,
        )


def _describe_page(html: str | None) -> dict:
    tree = parse_page(html)
    content_hash = (
        xxhash.xxh3_64_intdigest(
            "\n".join(block.text for block in tree.blocks()).encode()
        )
        >> 1
    )
    return {
        "content": content_hash,
        "outline": json.dumps(
            _serialize_slot(build_outline([tree], 0)), separators=(",", ":")
        ),
    }


def _serialize_slot(slot: Slot) -> list:
    return [slot.tag, slot.name, *map(_serialize_slot, slot.children)]


def _deserialize_slot(lists: list) -> Slot:
    tag, name, *children = lists
    return Slot(tag, name, list(map(_deserialize_slot, children)), elements=1)


def _assign_layouts(
    batches: Iterator[pa.RecordBatch], enough: int
) -> Iterator[pa.RecordBatch]:
    outline_rows = (row for batch in batches for row in batch.to_pylist())
    for host, host_rows in itertools.groupby(outline_rows, lambda row: row["host"]):
        clusters = sorted(
            _cluster_outlines(host_rows), key=lambda cluster: -cluster.pages
        )
        layout_sizes = dict.fromkeys(
            [c for c in clusters if c.varied and c.pages >= enough] or clusters[:1], 0
        )
        assignments = {
            c: c if c in layout_sizes else _find_nearest_cluster(layout_sizes, c)
            for c in clusters
        }
        for cluster, layout in assignments.items():
            layout_sizes[layout] += cluster.pages
        dominant_layout = max(layout_sizes, key=layout_sizes.get)
        for cluster, layout in assignments.items():
            common_fields = {
                "host": host,
                "layout": None if layout is dominant_layout else layout.kinds[0],
                "pages": layout_sizes[layout],
                "bundle": cluster.kinds[0] if cluster.pages < enough else None,
            }
            yield pa.RecordBatch.from_pylist(
                [
                    common_fields | {"kind": outline_hash}
                    for outline_hash in cluster.kinds
                ],
                _LAYOUTS_SCHEMA,
            )


def _cluster_outlines(outline_rows: Iterable[dict]) -> list[_LayoutCluster]:
    """Greedily assign each outline to the most similar compatible cluster, or start a new one.

    A cluster is compatible if its model and the outline would share a wrapper regardless of which is processed first.
    """
    clusters: list[_LayoutCluster] = []
    for row in outline_rows:
        outline = _deserialize_slot(json.loads(row["outline"]))
        num_slots = sum(1 for _ in outline.walk())
        similarities = {
            cluster: match_trees(cluster.model, outline)[0]
            / max(cluster.slots, num_slots)
            for cluster in clusters
            if min(cluster.slots, num_slots)
            >= MIN_SIMILARITY * max(cluster.slots, num_slots)
        }
        cluster = max(similarities, key=similarities.get, default=None)
        if cluster is None or similarities[cluster] < MIN_SIMILARITY:
            clusters.append(cluster := _LayoutCluster(outline, num_slots))
        cluster.varied = row["varied"] or bool(cluster.kinds)
        cluster.kinds.append(row["kind"])
        cluster.pages += row["pages"]
    return clusters


def _find_nearest_cluster(
    candidates: Iterable[_LayoutCluster], cluster: _LayoutCluster
) -> _LayoutCluster:
    return max(
        candidates, key=lambda candidate: match_trees(candidate.model, cluster.model)[0]
    )
