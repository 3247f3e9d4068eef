"""Test Stupid Backoff scores against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from cohortlake.llm import blocks
from cohortlake.llm.backoff import BackoffSettings, score_documents
from cohortlake.llm.words import RaggedArray, lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def words_of(text):
    return tuple(regex.findall(r"[\pL\pM\pN]+", (text or "").lower()))


def count_ngrams(texts, order):
    tokenized = map(words_of, texts)
    return Counter(
        words[i : i + n]
        for words in tokenized
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )


def expected_row(doc_id, text, counts, doc_counts, total_words, order):
    words = words_of(text)
    score = 0.0
    by_order = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram, factor = words[max(end - order, 0) : end], 1.0
        while len(ngram) > 1 and counts[ngram] == doc_counts[ngram]:
            ngram, factor = ngram[1:], factor * 0.4
        count, context_count = (
            counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
        )
        score += math.log10(
            factor
            * (
                count / context_count
                if len(ngram) > 1
                else (count + 1) / (total_words + 1)
            )
        )
        by_order[len(ngram) if count else 0] += 1
    return (
        doc_id,
        len(words),
        score,
        10 ** (-score / len(words)) if words else None,
        tuple(by_order),
    )


def collect_scores(result):
    return [(*row[:4], tuple(row[4])) for row in collect_rows(result)]


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1, syllables=["ba", "ke", "li"])
    texts = [generator.text(generator.draw.randint(1, 150)) for _ in range(80)]
    return [*enumerate(texts + texts[:1] * 40), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "settings",
    [BackoffSettings(), BackoffSettings(order=5, shard_bytes=9000, bucket_words=7000)],
)
def test_leave_one_out_scores_match_reference(spark, rows, settings):
    counts = count_ngrams((text for _, text in rows), settings.order)
    total_words = sum(len(words_of(text)) for _, text in rows)
    expected = [
        expected_row(
            doc_id,
            text,
            counts,
            count_ngrams([text], settings.order),
            total_words - len(words_of(text)),
            settings.order,
        )
        for doc_id, text in rows
    ]
    scored = score_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "shard", "n_words"),
        settings=settings,
    )
    assert_same_rows(collect_scores(scored), expected)


@pytest.mark.parametrize("trained_on", [60, 0])
def test_separate_training_corpus_uses_full_counts(spark, rows, trained_on):
    training = rows[:trained_on]
    counts = count_ngrams((text for _, text in training), 3)
    total_words = sum(len(words_of(text)) for _, text in training)
    scored = score_documents(
        create_documents_df(spark, rows[50:]),
        create_documents_df(spark, training),
        BackoffSettings(bucket_words=9000),
    )
    assert_same_rows(
        collect_scores(scored),
        [expected_row(*row, counts, Counter(), total_words, 3) for row in rows[50:]],
    )


def test_handles_empty_input_and_null_text(spark):
    assert score_documents(create_documents_df(spark, [])).isEmpty()
    assert collect_scores(score_documents(create_documents_df(spark, [(1, None)]))) == [
        (1, 0, 0.0, None, (0, 0, 0, 0))
    ]


def test_block_packing_round_trips():
    rng = random.Random(2)
    int_lists = [
        sorted(rng.getrandbits(rng.randint(0, 64)) for _ in range(rng.randint(0, 30)))
        for _ in range(200)
    ]
    original = RaggedArray(
        np.array(sum(int_lists, []), np.uint64),
        lengths_to_offsets([len(values) for values in int_lists]),
    )
    for pack, unpack in (
        (blocks.pack, blocks.unpack),
        (blocks.pack_ascending, blocks.unpack_ascending),
    ):
        packed = pack(original)
        unpacked = unpack(pa.chunked_array([packed[:70], packed[70:]]))
        assert [unpacked.row(i).tolist() for i in range(len(int_lists))] == int_lists
