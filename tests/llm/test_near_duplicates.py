"""Tests for SimHash near-duplicate clustering against a brute-force reference implementation."""

import random
import re

import pytest
import xxhash

from cohortlake.llm.bits import to_hex, build_block_masks
from cohortlake.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(radius, fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def rows():
    text_gen = TextGenerator(1)
    texts = [text_gen.text(text_gen.draw.choice([2, 5, 400, 900])) for _ in range(40)]
    texts += [
        f"{text} {suffix}" for text in texts[:20] for suffix in ("more", "other words")
    ]
    texts += [text.upper() for text in texts[:10]] + [texts[0]] * 50
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def get_min_cluster_ids(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(4, set(fingerprints))
    )
    cluster_members = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fp]
        ]
        for fp in fingerprints
    ]
    return fingerprints, [
        min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for doc_ids in cluster_members
    ]


def test_clusters_match_brute_force_reference(spark, rows):
    fingerprints, cluster_ids = get_min_cluster_ids(rows)
    assert len(set(cluster_ids)) < len(
        set(fingerprints)
    ), "some near copies have fingerprints of their own"
    grouped_df = group_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, rows), "fingerprint", "identity", "component_id"
        )
    )
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for (doc_id, _), fp, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]
    assert_same_rows(
        collect_rows(grouped_df.withColumn("fingerprint", to_hex("fingerprint"))),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark, rows):
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "leader", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "leader"),
        [(doc_id, "mine") for doc_id in set(get_min_cluster_ids(rows)[1])],
    )


@pytest.mark.parametrize("region_rows", [10_000, 20])
def test_small_tiles_and_regions_preserve_connectivity_and_dense_clusters_emit_few_edges(
    spark, region_rows
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(60):
        current_fp = rng.getrandbits(64) - 2**63
        for _ in range(6):
            current_fp ^= sum(
                1 << bit for bit in rng.sample(range(63), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(current_fp)
    fingerprints |= {1 << low | 1 << high for high in range(30) for low in range(high)}
    settings = NearDuplicateSettings(tile_rows=150, region_rows=region_rows)
    edges = collect_rows(
        link_fingerprints(
            create_df(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
            settings,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(4, fingerprints)
    )
    assert len(edges) < len(find_pairs_within_radius(4, fingerprints)) / 10


@pytest.mark.parametrize(
    ("radius", "key_bits"),
    [(0, 16), (3, 16), (3, 30), (4, 5), (4, 20), (9, 40), (40, 8)],
)
def test_fingerprints_within_radius_match_on_at_least_one_block_mask(radius, key_bits):
    rng = random.Random(3)
    masks = build_block_masks(radius, key_bits)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_deduplication_shuffles_text_column_once(spark, small_dir, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(spark.read.parquet(f"{small_dir}/documents.parquet")).explain(
        "formatted"
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:text|first)#", capsys.readouterr().out
            )
        )
        == 1
    )
