"""Test the generic operators against brute-force results on inputs with ties, nulls and key skew."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, spark_partition_id

from cohortlake.operators.components import connected_components
from cohortlake.operators.diff import diff_columns, diff_by_key, diff_rows
from cohortlake.operators.intervals import (
    merge_intervals,
    aggregate_slot_intervals,
    filter_within_intervals,
)
from cohortlake.operators.joins import flag_members, lookup_join, upsert_by_key
from cohortlake.operators.near_match import find_one_edit_matches
from cohortlake.operators.percentiles import exact_percentile
from cohortlake.operators.ranking import (
    with_running_totals,
    sort_with_salting,
    top_n_per_group,
)
from tests.odd_exports import SOAP
from tests.support import assert_same_rows, create_df, collect_by_key, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

START = datetime(2025, 1, 1)
MONTH = timedelta(days=30)


def test_lookup_never_matches_null_keys(spark):
    df = create_df(spark, "k string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 4)])
    lookup_df = create_df(spark, "k string, v int", [("a", 10), (None, 20)])
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, "k")),
        [("a", 1, 10), ("a", 2, 10), (None, 3, None), ("b", 4, None)],
    )
    flagged_df = flag_members(df, df.filter("n < 4"), "k", "seen")
    assert collect_by_key(flagged_df, "n", "seen") == {
        1: True,
        2: True,
        3: False,
        4: False,
    }


def test_upsert_replaces_all_rows_with_matching_key(spark):
    target_df = create_df(
        spark, "k string, n int", [("a", 1), ("a", 2), ("b", 3), ("b", 3)]
    )
    updates_df = create_df(spark, "k string, n int", [("a", None), ("c", 5)])
    assert_same_rows(
        collect_rows(upsert_by_key(target_df, updates_df, ["k"])),
        [("a", None), ("b", 3), ("b", 3), ("c", 5)],
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaabc"), rng.choice([5, 5, 5, rng.randrange(-9, 9)]), key)
        for key in range(3000)
    ]
    measures = {"rank": lit(1), "so_far": col("v")}
    result_df = with_running_totals(
        create_df(spark, "g string, v int, k int", rows),
        [desc("v"), "k"],
        measures,
        by=["g"],
    )
    expected = {}
    for group in "abc":
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        sums = list(accumulate(row[1] for row in group_rows))
        expected |= {
            row[2]: (i + 1, len(group_rows), sums[i], sums[-1])
            for i, row in enumerate(group_rows)
        }
    assert (
        collect_by_key(result_df, "k", "rank", "rank_total", "so_far", "so_far_total")
        == expected
    )


def test_top_n_per_group_returns_at_most_n_rows_despite_ties(spark):
    df = create_df(spark, "g int, v int", [(1, 7), (1, 7), (1, 7), (2, 3)])
    assert_same_rows(
        collect_rows(top_n_per_group(df, ["v"], 2, "rank", by=["g"])),
        [(1, 7, 1), (1, 7, 2), (2, 3, 1)],
    )


@pytest.mark.parametrize("percent", [0, 35, 80, 100])
def test_percentiles_are_exact(spark, percent):
    rng = random.Random(percent)
    cents = [0, 0, 1, -1, 10**6, 10**6 + 1, 10**6 + 2, -(10**9), 10**21 - 1, 10**21 - 2]
    sizes = [*range(1, 40), 900]
    groups = {
        size: sorted(rng.choice([*cents, rng.randrange(5000)]) for _ in range(size))
        for size in sizes
    }
    rows = [
        (size, Decimal(value) / 100, value % 7)
        for size in sizes
        for value in groups[size]
    ]
    df = create_df(spark, "g int, v decimal(22,2), w int", [*rows, (1, None, 5)])
    actual = collect_by_key(
        exact_percentile(df, "v", percent, ["g"], weight="w"),
        "g",
        "percentile",
        "top_weight",
    )
    for size, values in groups.items():
        lower_idx, fraction = divmod(Fraction(percent * (size - 1), 100), 1)
        percentile = (
            values[lower_idx]
            + (values[min(lower_idx + 1, size - 1)] - values[lower_idx]) * fraction
        )
        assert actual[size] == (
            percentile / 100,
            sum(value % 7 for value in values if value >= percentile),
        )


def test_salted_sort_distributes_duplicates_across_partitions(spark):
    values = [None, *range(2000), *[700] * 4000]
    sorted_df = sort_with_salting(
        create_df(spark, "v int", [(value,) for value in values]),
        [desc_nulls_last("v")],
        3,
    )
    rows = collect_rows(sorted_df.withColumn("partition", spark_partition_id()))
    assert [value for value, _ in rows] == [*sorted(values[1:], reverse=True), None]
    assert len({partition for value, partition in rows if value == 700}) >= 3


def merge_event_intervals(spark, events):
    return merge_intervals(
        aggregate_slot_intervals(
            create_df(spark, "k int, t timestamp_ntz", events), "k", "t", 30
        ),
        "k",
    )


def test_intervals_merge_when_adjacent_but_not_across_one_second_gap(spark):
    after_gap = START + MONTH + timedelta(seconds=1)
    expected = [
        (1, START, START + 2 * MONTH, 2),
        (2, START, START + MONTH, 1),
        (2, after_gap, after_gap + MONTH, 1),
    ]
    events = [(1, START), (1, START + MONTH), (2, START), (2, after_gap), (3, None)]
    assert_same_rows(collect_rows(merge_event_intervals(spark, events)), expected)


def test_nested_interval_does_not_truncate_enclosing_interval(spark):
    day_offsets = [(0, 50), (5, 10), (40, 60), (61, 70)]
    intervals = [
        (1, START + timedelta(start), START + timedelta(end), 1)
        for start, end in day_offsets
    ]
    schema = "k int, valid_from timestamp_ntz, valid_until timestamp_ntz, events int"
    assert sorted(
        collect_rows(
            merge_intervals(create_df(spark, schema, intervals), "k"), "events"
        )
    ) == [(1,), (3,)]


def test_filter_within_intervals_matches_brute_force(spark):
    rng = random.Random(2)
    times_around_epoch = [
        datetime(1968, 1, 1) + timedelta(hours=12 * step) for step in range(3000)
    ]
    events = [(rng.randrange(4), rng.choice(times_around_epoch)) for _ in range(120)]
    offsets = [timedelta(0), -timedelta(seconds=1), MONTH, MONTH + timedelta(seconds=1)]
    boundary_rows = [(key, time + offset) for key, time in events for offset in offsets]
    df = create_df(
        spark,
        "k int, t timestamp_ntz",
        [*boundary_rows, (1, None), (None, events[0][1])],
    )
    expected = [
        (key, ts)
        for key, ts in boundary_rows
        if any(key == k and t <= ts <= t + MONTH for k, t in events)
    ]
    assert_same_rows(
        collect_rows(
            filter_within_intervals(
                df, "t", merge_event_intervals(spark, events), "k", 30
            )
        ),
        expected,
    )


def test_one_edit_matches_agree_with_brute_force(spark):
    alphabet = ["A", "É", SOAP]
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product(alphabet, repeat=length)
    ]
    random.Random(3).shuffle(words)
    queries = words[:120] + ["A" * 700]
    candidates = {*words[120:220], "A" * 701, "A" * 350 + "É" + "A" * 349}
    expected = {}
    for word in queries:
        edits = product(range(len(word) + 1), ["", *alphabet], (0, 1))
        variants = {
            word[:position] + inserted + word[position + num_deleted :]
            for position, inserted, num_deleted in edits
        }
        if matches := variants & candidates:
            expected[word] = (len(matches), min(matches))
    input_dfs = [
        create_df(spark, "w string, id string", [(word, word) for word in side])
        for side in (queries, candidates)
    ]
    assert (
        collect_by_key(
            find_one_edit_matches(*input_dfs, "w", "id"), "w", "matches", "id"
        )
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(130)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2400)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ] + [(7, 7), (5000, 5000)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_rows(
            connected_components(create_df(spark, "a int, b int", [*edges, (1, None)]))
        ),
        expected,
    )


def test_diff_rows_compares_multisets(spark):
    old_rows = [("a", None)] * 3 + [("b", 1.0), (None, 2.0)]
    new_rows = [("a", None), ("b", 1.0000001), (None, 2.0), (None, 2.0)]
    diff_df = diff_rows(
        create_df(spark, "k string, v double", old_rows),
        create_df(spark, "k string, v double", new_rows),
        ["k", "v"],
    )
    assert Counter(collect_rows(diff_df)) == Counter(
        [("a", None, 2, 0), (None, 2.0, 0, 1)]
    )


def test_diff_by_key_tolerates_only_null_vs_empty_and_nearly_equal_numbers(spark):
    pairs = [
        (None, ""),
        ("3", " 3.0"),
        ("1", "1.000001"),
        ("1", "1.0000011"),
        ("a", "A"),
        ("a", "a "),
        ("x", "0"),
    ]
    old_rows = [(i, pair[0], "") for i, pair in enumerate(pairs)]
    old_df = create_df(
        spark, "id int, v string, gone string", [*old_rows, (90, "", "")]
    )
    new_df = create_df(
        spark, "v string, id int", [(pair[1], i) for i, pair in enumerate(pairs)]
    )
    assert collect_by_key(
        diff_by_key(old_df, new_df, "id"), "finding", "column_name", "tally"
    ) == {
        "baseline_rows": ("id", 8),
        "current_rows": ("id", 7),
        "only_baseline": ("id", 1),
        "only_current": ("id", 0),
        "missing_column": ("gone", 1),
        "cell_mismatch": ("v", 4),
    }
    assert diff_columns(old_df.columns, new_df.columns).reordered
