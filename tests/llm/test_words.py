"""Tests that WordCache returns the same results as the uncached function at any capacity."""

import random

import pyarrow as pa
import pytest

from cohortlake.llm.words import WordCache

CODE_POINTS_TYPE = pa.list_(pa.uint32())


@pytest.mark.parametrize(
    ("capacity", "asked_again"), [(1 << 20, False), (2000, True), (0, True)]
)
def test_results_are_correct_and_recomputed_only_when_capacity_is_exceeded(
    capacity, asked_again
):
    rng, computed_words = random.Random(1), []
    words = ["", "東京", *(f"w{i}" for i in range(200))]

    def to_code_points(batch):
        computed_words.extend(batch.to_pylist())
        return pa.array(
            [list(map(ord, word)) for word in batch.to_pylist()], CODE_POINTS_TYPE
        )

    cache = WordCache(CODE_POINTS_TYPE, capacity)
    for batch_size in (0, 40, 40, len(words), 0, 90, len(words)):
        vocabulary = rng.sample(words, batch_size)
        results = cache.results(pa.array(vocabulary, pa.string()), to_code_points)
        assert [
            "".join(map(chr, result)) for result in results.to_pylist()
        ] == vocabulary
    assert (len(computed_words) > len(words)) == asked_again
