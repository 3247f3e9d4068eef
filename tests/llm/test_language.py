"""Tests for language identification on held-out text from synthetic languages and the sample documents."""

import pytest

from cohortlake.llm import queries
from cohortlake.llm.language import identify_language, learn_dictionaries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_by_key, collect_rows

LANGUAGES = {
    "aa": TextGenerator(1),
    "bb": TextGenerator(
        2, "sch ung ein ver zei ten kra öl".split(), "der die und von".split()
    ),
    "cc": TextGenerator(3, "при вет мир сло во да ня".split(), "и в не на".split()),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (language, text_gen.text(80))
        for language, text_gen in LANGUAGES.items()
        for _ in range(60)
    ]
    return create_df(
        spark,
        "lang string, text string",
        [*rows, *rows[:1] * 90, (None, "x"), ("aa", None), ("dd", "42")],
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return learn_dictionaries(labelled)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    ground_truth_df = queries.read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.97 and rejection_rate < 0.03


def test_ignores_case_and_punctuation_and_rejects_unknown_language(spark, dictionaries):
    known_rows = [
        (language, text_gen.text(30))
        for language, text_gen in LANGUAGES.items()
        for _ in range(10)
    ]
    known_rows += [
        (language, text.upper().replace(" ", "### ")) for language, text in known_rows
    ]
    known_rows += [
        ("bb", LANGUAGES["aa"].text(2000) + " " + LANGUAGES["bb"].text(9000))
    ]
    predictions_df = identify_language(
        create_df(
            spark, "lang string, text string", [*known_rows, (None, "ひらがな と 漢字")]
        ),
        dictionaries,
    )
    for language, predicted, rejected, score in collect_rows(
        predictions_df, "lang", "lang_pred", "lang_rejected", "lang_score"
    ):
        assert (
            (predicted, rejected, score > 0.5) == (language, False, True)
            if language
            else rejected
        )


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = {"zz": dictionaries["aa"], "aa": dictionaries["aa"]}
    predictions_df = identify_language(
        create_documents_df(spark, [(1, LANGUAGES["aa"].text(50))]),
        identical_dictionaries,
    )
    assert collect_rows(predictions_df, "lang_pred", "lang_score", "lang_rejected") == [
        ("aa", 0, True)
    ]


def test_dictionaries_are_size_limited_and_independent_of_partitioning(labelled):
    learned = [
        learn_dictionaries(labelled.repartition(num_partitions), 20, 2000)
        for num_partitions in (1, 5)
    ]
    assert learned[0] == learned[1]
    assert {
        language: len(content) for language, content in learned[0].items()
    } == dict.fromkeys(LANGUAGES, 2000)


@pytest.mark.parametrize("known", [["aa", "bb", "cc"], ["aa"], []])
def test_edge_case_rows_are_preserved_and_text_without_letters_is_undetermined(
    spark, dictionaries, known
):
    input_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "lang_pred", "record"
    )
    predictions_df = identify_language(
        input_df, {language: dictionaries[language] for language in known}
    )
    results = collect_by_key(
        predictions_df, "doc_id", "lang_pred", "lang_rejected", "record"
    )
    assert [results[doc_id] for doc_id in (-1, -2, -3, -4)] == [
        ("und", True, "mine")
    ] * 4
    assert results[-5] == (("aa", False, "mine") if known else ("und", True, "mine"))
    assert predictions_df.filter("lang_score between 0 and 1").count() == len(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_dictionaries_or_predictions(spark, labelled):
    assert learn_dictionaries(labelled.limit(0)) == {}
    assert identify_language(create_documents_df(spark, []), {}).isEmpty()
