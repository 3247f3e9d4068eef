"""Tests for tokenization against the reference tokenizer, and for best-fit sequence packing."""

import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortlake.llm.packing import PackingSettings, assemble_sequences, best_fit, pack
from cohortlake.llm.tokens import ID_TYPE, CachingEncoder, tokenize_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "'s",
        "'",
        "a",
        "Word",
        "é",
        "12",
    ]
    fragments += ["!", "<", "<|endoftext|>", "🙂", "東", "\0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    encoded = CachingEncoder(read_tokenizer_definition(name)).encode(pa.array(texts))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for i, text in enumerate(texts):
        assert (
            encoded.row(i).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_document_tokens_round_trip_through_packed_sequences(spark):
    text_gen = TextGenerator(2)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rows = [
        *((doc_id, text_gen.text(doc_id)) for doc_id in range(1, 90)),
        (90, " a" * 127),
        (91, " a" * 128),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *range(len(token_ids) % 128 or 128, len(token_ids) + 1, 128)]
        expected += [
            (doc_id, n, start, tuple(token_ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]

    pieces_df = tokenize_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "ids", "length"),
        capacity=128,
    )
    packed_df = pack(
        with_conflicting_columns(pieces_df, "item", "offset"), PackingSettings(128)
    )
    actual = [
        (*row[:3], tuple(np.frombuffer(row[3], ID_TYPE)))
        for row in collect_rows(packed_df, *pieces_df.columns[:3], "ids")
    ]
    assert_same_rows(actual, expected)
    assert (
        validate_and_count_sequences(packed_df, 128)
        <= 1.01 * sum(len(token_ids) for *_, token_ids in expected) / 128
    )

    unpacked_pieces = [
        (doc_id, tuple(token_ids))
        for _, sequence_bytes, doc_ids, offsets in collect_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, token_ids in zip(
            doc_ids, np.split(np.frombuffer(sequence_bytes, ID_TYPE), offsets[1:])
        )
    ]
    assert_same_rows(
        unpacked_pieces, [(doc_id, token_ids) for doc_id, *_, token_ids in expected]
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    lengths = random.Random(3).choices(range(0, 101), k=500)
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 100)):
        assert (
            offset
            == max(
                (load for load in bin_loads.values() if load + length <= 100), default=0
            )
            == bin_loads[bin_id]
        )
        bin_loads[bin_id] += length


def test_hierarchical_packing_wastes_less_than_leaf_only_packing(spark):
    lengths = random.Random(4).choices(range(1, 200), k=3000)
    pieces_df = create_df(spark, "length long", [(length,) for length in lengths])
    tree_settings, leaf_only_settings = (
        PackingSettings(2048, fill_threshold, group_items=30, fan_in=5)
        for fill_threshold in (0.99, 0)
    )
    lower_bound = math.ceil(sum(lengths) / 2048)
    packed_df = pack(pieces_df, tree_settings)
    assert (
        validate_and_count_sequences(packed_df, 2048) - lower_bound
        < (
            validate_and_count_sequences(pack(pieces_df, leaf_only_settings), 2048)
            - lower_bound
        )
        / 4
    )
    shortest, second_shortest = sorted(
        total
        for _, total in collect_rows(packed_df.groupBy("sequence_id").sum("length"))
    )[:2]
    assert (
        shortest + second_shortest > 2048
    ), "no two sequences are left that could be merged"


def test_unmergeable_bins_are_assigned_and_invalid_lengths_get_nulls(spark):
    pieces_df = create_df(spark, "length int", [(6,)] * 200 + [(None,), (-1,), (11,)])
    packed_df = pack(pieces_df, PackingSettings(10, group_items=60, fan_in=4))
    assert validate_and_count_sequences(packed_df.filter("length = 6"), 10) == 200
    assert (
        collect_rows(
            packed_df.filter("length is distinct from 6"), "sequence_id", "offset"
        )
        == [(None, None)] * 3
    )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack(tokenize_pieces(create_documents_df(spark, [])))
    ).isEmpty()
