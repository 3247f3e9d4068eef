"""Tests for weighted fingerprints, with neighbour search checked against a brute-force comparison."""

import random

import pytest
from pyspark.sql.functions import avg, col

from cohortlake.llm.fingerprints import (
    add_fingerprints,
    count_neighbours,
    hamming_similarity,
    find_near_pairs,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_by_key, collect_rows


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_similarity_decreases_with_fraction_of_text_replaced(spark):
    text_gen, rows = TextGenerator(1), []
    for num_replaced in (0, 20, 100, 400):
        for words in (text_gen.words(400) for _ in range(30)):
            rows.append(
                (
                    num_replaced,
                    " ".join(words),
                    " ".join(
                        words[: 400 - num_replaced] + text_gen.words(num_replaced)
                    ),
                )
            )
    pairs_df = create_df(spark, "replaced int, text string, edit string", rows)
    fingerprints_df = add_fingerprints(add_fingerprints(pairs_df), "edit", "of_edit")
    similarity = hamming_similarity(col("fingerprint"), col("of_edit"))
    means = collect_by_key(
        fingerprints_df.groupBy("replaced").agg(avg(similarity).alias("mean")),
        "replaced",
        "mean",
    )
    assert (
        means[0] == 1
        and means[20] > 0.87
        and 0.72 < means[100] < 0.83
        and 0.45 < means[400] < 0.58
    )


def test_repeated_phrase_does_not_dominate_fingerprint(spark):
    text_gen = TextGenerator(2)
    rows = [(doc_id, text_gen.text(600) + " buy now" * 300) for doc_id in range(2)]
    assert (
        hamming_distance(
            *collect_by_key(
                add_fingerprints(create_documents_df(spark, rows)),
                "doc_id",
                "fingerprint",
            ).values()
        )
        > 15
    )


def test_edge_case_rows_are_preserved_and_fingerprints_are_independent_of_partitioning(
    spark,
):
    rows = [*EDGE_CASE_ROWS, (1, LONG_TEXT.upper()), (2, "Twice: the SAME row!")]
    input_df = with_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
    assert add_fingerprints(input_df).columns == input_df.columns
    single_partition_rows, multi_partition_rows = (
        collect_rows(add_fingerprints(create_documents_df(spark, rows, num_partitions)))
        for num_partitions in (1, 7)
    )
    assert_same_rows(single_partition_rows, multi_partition_rows)
    fingerprints = {doc_id: fp for doc_id, _, fp in single_partition_rows}
    assert (
        len(single_partition_rows) == len(rows)
        and fingerprints[-1] == fingerprints[-2] == fingerprints[-3] == 0
    )
    assert fingerprints[1] == fingerprints[-5] != fingerprints[2] == fingerprints[-8]


@pytest.mark.parametrize(
    ("radius", "cell_rows"), [(3, 256), (3, 16), (6, 40), (0, 256)]
)
def test_neighbour_search_finds_exactly_the_pairs_within_radius(
    spark, radius, cell_rows
):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(30)] + [0] * 30
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4)))
        for _ in range(400)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    fingerprints_df = create_df(
        spark,
        "fingerprint long, neighbours string",
        [(fp, "mine") for fp in [*fingerprints, None]],
    )

    expected_pairs = {
        (a, b, hamming_distance(a, b))
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= radius
    }
    assert_same_rows(
        collect_rows(find_near_pairs(fingerprints_df, radius, cell_rows)),
        expected_pairs,
    )
    expected_counts = [
        (fp, sum(hamming_distance(fp, other) <= radius for other in fingerprints) - 1)
        for fp in fingerprints
    ]
    assert_same_rows(
        collect_rows(count_neighbours(fingerprints_df, radius, cell_rows)),
        [*expected_counts, (None, None)],
    )


def test_empty_input_returns_no_neighbours(spark):
    assert count_neighbours(add_fingerprints(create_documents_df(spark, []))).isEmpty()
