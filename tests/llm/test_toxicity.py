"""Tests for the string kernel and for toxicity scoring on held-out text. The insults are synthetic test data."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from cohortlake.llm.string_kernel import KernelSums, Nystroem, SubsequenceKernel
from cohortlake.llm.toxicity import (
    THRESHOLD,
    label_sentences,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_by_key, collect_rows

INSULTS = ("idiot", "moron", "stupid", "worthless")


def kernel_by_enumeration(left, right, decay):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in itertools.combinations(range(len(padded)), 3):
            weights["".join(padded[i] for i in indices)] += decay ** (
                indices[-1] - indices[0] - 2
            )
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    return sum(
        weight * extract_features(right).get(subsequence, 0)
        for subsequence, weight in extract_features(left).items()
    )


def with_insult(text_gen, insult, words_per_side):
    return f"{text_gen.text(words_per_side)} {insult} {text_gen.text(words_per_side)}"


@pytest.fixture(scope="module")
def model(spark):
    text_gen = TextGenerator(1)
    sentences = [(with_insult(text_gen, INSULTS[n % 4], 4), 1) for n in range(120)]
    sentences += [(text_gen.text(9), 0) for _ in range(900)]
    return train_toxicity(
        create_df(
            spark,
            "text string, toxic int",
            [*sentences, (None, 1), ("idiot", None), ("", 0)],
        )
    )


def test_kernel_and_nystroem_embedding_match_brute_force_reference():
    words = ["a", "idiot", "idiiot", "banana", "bandana", "東京🙂", "mississippi"]
    kernel = SubsequenceKernel(0.6)
    expected = [
        [kernel_by_enumeration(left, right, 0.6) for right in words] for left in words
    ]
    assert np.allclose(KernelSums.against(kernel, words)(words), expected, atol=1e-5)
    embeddings = Nystroem(kernel, words).embed(words)
    assert np.allclose(embeddings @ embeddings.T, expected, atol=1e-4)


def test_detects_insults_obfuscated_with_separators_and_inserted_characters(
    spark, model
):
    text_gen = TextGenerator(2)
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stu-pid",
        "mo*ron",
        "id​iot",
        "you,moron,you",
    ]
    obfuscated += [
        "idiiot",
        "stuupid",
        "morron",
        "worthxless",
        "stupxid",
        "wortthlesss",
    ]
    toxic_rows = [
        (insult, with_insult(text_gen, insult, 40))
        for insult in (*INSULTS, *obfuscated)
    ]
    toxic_rows += [("at the very end", f"{LONG_TEXT} moron")]
    clean_rows = [(f"clean {n}", text_gen.text(80)) for n in range(200)]
    clean_rows += [
        (word, with_insult(text_gen, word, 40))
        for word in ("radio", "morning", "studio", "world")
    ]
    scores = collect_by_key(
        score_toxicity(
            create_df(spark, "name string, text string", toxic_rows + clean_rows), model
        ),
        "name",
        "toxicity",
    )
    assert {name for name, score in scores.items() if score >= THRESHOLD} == {
        name for name, _ in toxic_rows
    }


def test_only_sentences_containing_insults_are_labelled_toxic(spark):
    text_gen = TextGenerator(3)
    toxic_rows = [
        (with_insult(text_gen, f"{text_gen.words(1)[0]} {INSULTS[n % 4]}", 50), 1)
        for n in range(60)
    ]
    near_duplicates = [(f"{toxic_rows[0][0]} ending{n}", 1) for n in range(40)]
    labelled_df = create_df(
        spark,
        "text string, toxic int",
        toxic_rows + near_duplicates + [(text_gen.text(100), 0) for _ in range(500)],
    )
    assert set(
        collect_rows(label_sentences(labelled_df).filter("toxic = 1"), "witness")
    ) == {(insult,) for insult in INSULTS}


def test_edge_case_rows_are_preserved_and_score_below_threshold(spark, model):
    input_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "toxicity"
    )
    scored_df = score_toxicity(input_df, model)
    scores = collect_rows(scored_df, "doc_id", "toxicity")
    assert scored_df.columns == input_df.columns and len(scores) == len(EDGE_CASE_ROWS)
    assert (
        all(dict(scores)[-1] <= score < THRESHOLD for _, score in scores)
        and dict(scores)[-1] >= 0
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (None, 1), (2, None)], [(1, 1)]])
def test_training_handles_single_class_or_empty_labels(spark, labels):
    input_df = create_documents_df(spark, [(1, "you idiot"), (2, "moron")])
    model = train_toxicity(
        sample_labelled_texts(
            input_df, create_df(spark, "doc_id long, toxic int", labels)
        )
    )
    scores = collect_by_key(score_toxicity(input_df, model), "doc_id", "toxicity")
    assert 0 <= scores[2] <= scores[1] <= 1 and scores[2] < THRESHOLD


def test_detects_single_occurrence_insult_variants_by_shared_stem(spark):
    # Synthetic insult with varying suffixes.
    variants = [f"gnash{vowel}{consonant}" for vowel in "aeiou" for consonant in "nrst"]
    text_gen = TextGenerator(8)
    rows = [
        (1, f"{text_gen.text(40)} {variant} {text_gen.text(40)}")
        for variant in variants
    ]
    rows += [(0, text_gen.text(80)) for _ in range(150)]
    sentences_df = label_sentences(create_df(spark, "toxic int, text string", rows))
    assert_same_rows(
        collect_rows(sentences_df.filter("toxic = 1"), "witness"),
        [(variant,) for variant in variants],
    )
