"""Near-duplicate detection using SimHash and exact pairwise comparison of fingerprint tiles."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
)

from cohortlake.llm.bits import build_block_masks, apply_masks, compute_simhash
from cohortlake.llm.runtime import prepare, make_text_udf, get_unused_column_name
from cohortlake.llm.words import RaggedArray, lengths_to_offsets
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import lookup_join
from cohortlake.session import materialize

_SHINGLE_SEED = 42

# Comparisons per vectorized chunk, sized so that intermediate results fit in the CPU cache.
_STRIP_CELLS = 1 << 16


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Near-duplicate matching and partitioning settings. ``tile_rows`` and ``region_rows`` do not affect results."""

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 8192
    region_rows: int = 1 << 18


def group_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Text is split on ASCII whitespace, and A-Z is lowercased. Every shingle contributes to the SimHash, including
    duplicates; a text with fewer words than a shingle forms one shingle. Null, empty or blank text has fingerprint 0
    and is matched like any other. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = _materialize_fingerprints(documents, settings)
    return lookup_join(
        fingerprints, _leaders(fingerprints, settings).drop("identity"), "fingerprint"
    ).selectExpr("identity.doc_id", "fingerprint", "leader.doc_id as component_id")


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the minimum id, with all its columns.

    Ties on id are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """

    def build_join_key(identity: Column) -> Column:
        """Build a string join key. A struct key would be cast, making Spark reshuffle the texts to deduplicate."""
        return concat_ws(":", identity["doc_id"], identity["digest"]).alias(key_col)

    key_col = get_unused_column_name(documents, "leader")
    leaders = _leaders(_materialize_fingerprints(documents, settings), settings).filter(
        "leader = identity"
    )
    leader_rows = documents.select("*", build_join_key(_build_identity_key())).join(
        leaders.select(build_join_key(col("leader"))), key_col
    )
    return leader_rows.dropDuplicates([key_col]).drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as all distinct fingerprint pairs within the radius.

    A tile holds up to about ``tile_rows`` fingerprints with the same popcount. Two tiles are compared exhaustively
    unless their popcounts differ by more than the radius. Matches are immediately reduced to a spanning forest, so
    the edge count for a cluster of near duplicates is linear in its size.

    Popcount pruning alone is still quadratic, so tiles are built within regions of about ``region_rows``
    fingerprints. Regions overlap so that any pair within the radius shares one. A corpus of that size is one region.
    """
    prepare(fingerprints.sparkSession)
    radius = settings.radius
    masks = build_block_masks(
        radius, key_bits=(fingerprints.count() // settings.region_rows).bit_length()
    )
    bucketed = fingerprints.select(
        "fingerprint", posexplode(apply_masks("fingerprint", masks))
    ).selectExpr(
        "fingerprint", "xxhash64(pos, col) as region", "bit_count(fingerprint) as ones"
    )
    bucket_counts = bucketed.groupBy("region", "ones").count().groupBy("region")
    tiles = (
        lookup_join(
            bucketed,
            bucket_counts.agg(
                ceil(F.max("count") / settings.tile_rows).alias("shards")
            ),
            "region",
        )
        .groupBy(
            "region",
            "shards",
            "ones",
            expr("pmod(xxhash64(fingerprint), shards) as shard"),
        )
        .agg(collect_list("fingerprint").alias("tile"))
    )
    replicated_tiles = (
        materialize(tiles, "tiles")
        .withColumn("gap", explode(sequence(lit(0), lit(radius))))
        .withColumn("partner", expr("explode(sequence(0, shards - 1))"))
    )
    join_keys = ["region", "ones", "gap", "shard", "partner"]
    left = replicated_tiles.select(*join_keys, "tile")
    right = replicated_tiles.selectExpr(
        "region", "ones - gap", "gap", "partner", "shard", "tile"
    ).toDF(*join_keys, "other_tile")
    # Tile pairs are cheap to shuffle but expensive to compare, so partitions must not be coalesced by size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sides = [
        side.filter("gap > 0 or shard <= partner").repartition(
            num_partitions, *join_keys
        )
        for side in (left, right)
    ]
    tile_pairs = (
        sides[0].join(sides[1].hint("merge"), join_keys).select("tile", "other_tile")
    )
    return tile_pairs.mapInArrow(
        functools.partial(_link_tiles, radius=radius), "node long, root long"
    )


def _build_identity_key() -> Column:
    """Build a struct that identifies a row and sorts by id (nulls last), then by text hash."""
    return expr("struct(doc_id is null as unnamed, doc_id, xxhash64(text) as digest)")


def _materialize_fingerprints(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    fingerprint_fn = functools.partial(
        _compute_fingerprints, shingle_words=settings.shingle_words
    )
    fingerprint = make_text_udf(documents.sparkSession, fingerprint_fn, "long")("text")
    return materialize(
        documents.select(
            _build_identity_key().alias("identity"), fingerprint.alias("fingerprint")
        ),
        "simhash",
    )


def _leaders(fingerprints: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return each distinct fingerprint with its minimum ``identity`` and its component's minimum as ``leader``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity")),
        "simhash-classes",
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, settings)
    ).toDF("fingerprint", "root")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return lookup_join(
        components,
        components.groupBy("root").agg(F.min("identity").alias("leader")),
        "root",
    ).drop("root")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [
        _hash_shingles(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(
        compute_simhash(
            RaggedArray(
                np.concatenate(hashes), lengths_to_offsets([len(row) for row in hashes])
            )
        )
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SHINGLE_SEED)),
        np.uint64,
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, other_tile in zip(*batch.columns):
            left = tile.values.to_numpy()
            right = other_tile.values.to_numpy()
            nodes = np.concatenate([left, right])
            roots = nodes[
                _find_component_roots(
                    left.view(np.uint64), right.view(np.uint64), radius
                )
            ]
            if (is_non_root := nodes != roots).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "root": roots[is_non_root]}
                )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """For each fingerprint in the concatenated tiles, return the lowest index in its connected component."""
    roots = np.arange(len(left) + len(right))
    chunk_size = max(1, _STRIP_CELLS // len(right))
    xor_buffer = np.empty((chunk_size, len(right)), np.uint64)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size, None]
        distances = np.bitwise_count(
            np.bitwise_xor(chunk, right, out=xor_buffer[: len(chunk)])
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            is_distinct = distances[rows, columns] > 0
            roots = _union_components(
                roots, start + rows[is_distinct], len(left) + columns[is_distinct]
            )
    return roots


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
