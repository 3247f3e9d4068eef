"""Test detection of injected benchmark passages and paraphrases, and check SVD and LCS against reference results."""

import math
import random

import numpy as np
import pytest

from cohortlake.llm.decontamination import (
    DecontaminationSettings,
    common_subsequence_length,
    find_leaks,
)
from cohortlake.llm.latent import SPARSE_ROWS_SCHEMA, randomized_svd
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices(range(6), k=rng.randint(0, 90)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for value in left:
            prev_row, row = row, [0]
            for i, candidate in enumerate(right):
                row.append(
                    prev_row[i] + 1
                    if value == candidate
                    else max(prev_row[i + 1], row[-1])
                )
        assert common_subsequence_length(left, right) == row[-1]


def test_randomized_svd_matches_numpy_on_low_rank_matrix(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 40))
    matrix_df = create_df(
        spark, SPARSE_ROWS_SCHEMA, [(list(range(40)), row.tolist()) for row in matrix]
    ).repartition(4)
    values, vectors = randomized_svd(matrix_df, width=40, rank=6)
    exact = np.linalg.svd(matrix)
    assert np.allclose(values, exact.S[:6], rtol=1e-4)
    assert np.allclose(np.abs(exact.Vh[:6] @ vectors), np.eye(6), atol=1e-3)


@pytest.mark.parametrize(
    "settings",
    [DecontaminationSettings(), DecontaminationSettings(index_characters=200_000)],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, settings):
    """The benchmark has ten times as many passages as there are latent dimensions."""
    generator = TextGenerator(3)
    items = [
        generator.words(generator.draw.choice([8, 15, 30, 60, 120])) for _ in range(700)
    ]
    answers = {item_id: f"solution{item_id} exactly" for item_id in range(0, 700, 2)}

    def paraphrase(words, step):
        return [
            generator.words(1)[0] + "x" if i % step == 1 else word
            for i, word in enumerate(words)
        ]

    positives = [(n, items[n]) for n in range(100)]
    positives += [
        (n, [f"{word.upper()},\n" for word in items[n]]) for n in range(100, 120)
    ]
    positives += [
        (n, paraphrase(items[n], 5)) for n in range(120, 200) if len(items[n]) > 8
    ]
    positives += [(n, items[n][40:70]) for n in range(200, 300) if len(items[n]) == 120]
    partial_matches = [
        (n, [word if i % 7 < 4 else "so" for i, word in enumerate(items[n])])
        for n in range(300, 400, 2)
    ]
    partial_matches = [(n, words) for n, words in partial_matches if len(words) >= 60]
    positives += [(n, [*words, answers[n]]) for n, words in partial_matches]
    negatives = [words for _, words in partial_matches] + [
        sorted(items[n]) for n in range(400, 450) if len(items[n]) >= 30
    ]
    negatives += [[answers[0]], *([] for _ in range(200))]

    passages = [*(words for _, words in positives), *negatives]
    texts = [
        f"{generator.text(generator.draw.randint(0, 200))} {' '.join(words)} {generator.text(50)}"
        for words in passages
    ]
    rows = [
        *enumerate(texts),
        (9999, f"{LONG_TEXT} {' '.join(items[500])}"),
        *EDGE_CASE_ROWS,
    ]
    benchmark = [
        (item_id, " ".join(words), answers.get(item_id))
        for item_id, words in enumerate(items)
    ]
    benchmark += [benchmark[0], (1000, None, None), (1001, "", "x"), (None, "?!", None)]

    result = find_leaks(
        with_conflicting_columns(
            create_documents_df(spark, rows),
            "leaks",
            "contaminated",
            "digest",
            "more_leaks",
        ),
        create_df(spark, "item_id long, text string, answer string", benchmark),
        settings,
    )
    expected = {doc_id: (item_id,) for doc_id, (item_id, _) in enumerate(positives)} | {
        9999: (500,)
    }
    assert_same_rows(
        [
            (doc_id, flag, tuple(item_ids))
            for doc_id, flag, item_ids in collect_rows(
                result, "doc_id", "contaminated", "leaks.item_id"
            )
        ],
        [(doc_id, doc_id in expected, expected.get(doc_id, ())) for doc_id, _ in rows],
    )


def test_detects_leaks_at_each_rule_threshold(spark):
    generator = TextGenerator(5)
    items = [generator.words(generator.draw.randint(32, 90)) for _ in range(400)]
    answers = [
        f"solution{item_id}" if item_id % 4 == 1 else None for item_id in range(400)
    ]

    def perturb(words, num_kept):
        kept_indices = generator.draw.sample(range(len(words)), num_kept)
        return [
            word if i in kept_indices else generator.words(1)[0] + "x"
            for i, word in enumerate(words)
        ]

    def build_excerpt(item_id, num_missing):
        item = items[item_id]
        start = generator.draw.randint(0, len(item) - 13)
        overlap = math.ceil(len(item) * 45 / 100) - num_missing
        return [
            item[start : start + 13 - num_missing],
            [*perturb(item, overlap), answers[item_id]],
            [*perturb(item[:-5], overlap - 5), *item[-5:]],
            perturb(item, math.ceil(len(item) * 65 / 100)),
        ][item_id % 4]

    rows = [
        (
            n,
            f"{generator.text(n % 97)} {' '.join(build_excerpt(n, 0))} {generator.text(50)}",
        )
        for n in range(400)
    ]
    rows += [(-1, " ".join(build_excerpt(n, 1))) for n in range(400) if n % 4 < 2]
    benchmark = [(n, " ".join(items[n]), answers[n]) for n in range(400)]
    result = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, "item_id long, text string, answer string", benchmark),
    )
    assert_same_rows(
        collect_rows(result.selectExpr("doc_id", "explode(leaks.item_id)")),
        [(n, n) for n in range(400)],
    )


def test_leaks_match_brute_force_sliding_window_search(spark):
    """The small vocabulary puts many document-item pairs just above or below a threshold."""
    rng = random.Random(6)
    items = [rng.choices("abcdefghijklmnop", k=rng.randint(1, 30)) for _ in range(30)]
    answers = [
        rng.choices("abcdefghijklmnop", k=rng.choice([0, 0, 1, 2, 6])) for _ in items
    ]
    texts = [
        rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 400)) for _ in items
    ]
    for text, item, answer in zip(texts, items, answers):
        for fragment in (answer, item[-rng.randint(8, 14) :]):
            offset = rng.randint(0, len(text))
            text[offset:offset] = fragment

    def iter_window_matches(text, item, item_answer):
        window_size = min(len(item) * 3 // 2, len(text))
        margin = len(item) // 2 + 64 + len(item_answer)
        for start in range(len(text) - window_size + 1):
            context = text[max(start - margin, 0) : start + window_size + margin]
            lcs_share = common_subsequence_length(
                item, text[start : start + window_size]
            ) / len(item)
            verbatim = any(item[i : i + 13] in context for i in range(len(item) - 12))
            answer_found = (item_answer or item[-5:]) in context
            if verbatim or lcs_share >= (0.45 if answer_found else 0.65):
                yield lcs_share, verbatim, answer_found

    expected = [
        (doc_id, item_id, *max(matches))
        for doc_id, text in enumerate(texts)
        for item_id, (item, answer) in enumerate(zip(items, answers))
        if (matches := list(iter_window_matches(*map("".join, (text, item, answer)))))
    ]
    benchmark = [
        (item_id, " ".join(item), " ".join(answers[item_id]))
        for item_id, item in enumerate(items)
    ]
    result = find_leaks(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        create_df(spark, "item_id long, text string, answer string", benchmark),
    ).selectExpr("doc_id", "inline(leaks)")
    assert_same_rows(
        collect_rows(
            result, "doc_id", "item_id", "lcs_share", "verbatim", "answer_found"
        ),
        expected,
    )


def test_multi_block_benchmark_materializes_only_leaks(spark, tmp_path):
    generator = TextGenerator(4)
    items = [generator.text(30) for _ in range(12)]
    rows = [(1, " ".join(items))] * 3 + [
        (2, generator.text(90)),
        (None, items[5]),
        (3, None),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    input_df = with_conflicting_columns(
        spark.read.parquet(str(tmp_path / "documents")), "digest"
    )
    settings = DecontaminationSettings(index_characters=sum(map(len, items)) // 3 + 1)
    result = find_leaks(
        input_df,
        create_df(spark, "item_id long, text string", list(enumerate(items))),
        settings,
    )

    assert result.columns == [*input_df.columns, "leaks", "contaminated"]
    assert_same_rows(
        [
            (doc_id, digest, tuple(item_ids))
            for doc_id, digest, item_ids in collect_rows(
                result, "doc_id", "digest", "leaks.item_id"
            )
        ],
        [(1, "mine", tuple(range(12)))] * 3
        + [(2, "mine", ()), (None, "mine", (5,)), (3, "mine", ())],
    )
    materialized_files = set(result.inputFiles()) - set(input_df.inputFiles())
    assert "text" not in spark.read.parquet(*materialized_files).columns


def test_loose_paraphrase_is_flagged_only_with_inline_answer(spark):
    # Synthetic question, not taken from a real benchmark.
    item = "Which river flows through the old town of Marlowe before it reaches the sea? Answer: the Quill"
    paraphrase = (
        "Name a river that flows through central Marlowe just before it meets the sea."
    )
    docs = create_documents_df(
        spark,
        [
            (1, f"{paraphrase} It is the Quill."),
            (2, f"{paraphrase} Nobody knows."),
            (3, "The Quill."),
        ],
    )
    result = find_leaks(
        docs, create_df(spark, "item_id int, text string", [(7, item)])
    ).filter("contaminated")
    assert collect_rows(result, "doc_id", "leaks.answer_found", "leaks.verbatim") == [
        (1, [True], [False])
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [(["some words"], []), (["some words"], ["?"]), ([], ["some words"])],
)
def test_empty_inputs_produce_no_leaks(spark, texts, items):
    benchmark = create_df(spark, "item_id long, text string", list(enumerate(items)))
    result = find_leaks(create_documents_df(spark, list(enumerate(texts))), benchmark)
    assert collect_rows(result, "contaminated") == [(False,)] * len(texts)
