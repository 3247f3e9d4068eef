"""Test the CLI entry points on the sample tables and check their query plans for scalability."""

import re

import pytest

from cohortlake.llm import queries
from cohortlake.llm.__main__ import main
from cohortlake.llm.language import identify_language
from cohortlake.llm.licenses import scan_licenses
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def result_of(spark, medium_dir, tmp_path):
    def run_query(name):
        main([name, "--input", medium_dir, "--output", f"{tmp_path}/{name}"])
        return spark.read.parquet(f"{tmp_path}/{name}")

    return run_query


@pytest.fixture(scope="module")
def documents(spark, medium_dir):
    return queries.read_table(spark, medium_dir, "documents")


def test_benchmark_leaks_match_brute_force_search(
    spark, medium_dir, documents, result_of
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for (text,) in collect_rows(
            queries.read_table(spark, medium_dir, "benchmark"), "text"
        )
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in collect_rows(documents, "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        collect_rows(result_of("benchmark_leaks"), "doc_id", "contaminated"), expected
    )


def test_toxicity_model_beats_all_negative_baseline_on_held_out_data(
    spark, medium_dir, result_of
):
    scored = result_of("toxicity_scores").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    error_count, toxic_count = (
        scored.filter("held_out")
        .selectExpr("count_if(predicted != toxic)", "sum(toxic)")
        .first()
    )
    assert error_count < toxic_count / 2


def test_exact_duplicates_are_neighbours_and_turns_are_in_order(documents, result_of):
    docs_with_counts = documents.join(documents.groupBy("text").count(), "text")
    fingerprinted = docs_with_counts.join(result_of("document_fingerprints"), "doc_id")
    assert fingerprinted.filter("neighbours >= count - 1").count() == documents.count()
    assert set(collect_rows(result_of("chat_segments"), "in_order")) == {(True,)}


def test_packed_sequence_count_is_near_optimal(result_of):
    sequence_count, token_count = (
        result_of("training_sequences")
        .selectExpr("count(*)", "sum(length(ids)) / 4")
        .first()
    )
    assert sequence_count <= 1.005 * token_count / 2048


def test_filters_evaluate_udf_once_without_shuffle(documents, capsys):
    identify_language(documents, {"aa": b"some words"}).filter(
        "not lang_rejected and lang_score > 0.1"
    ).explain()
    scan_licenses(documents).filter("license_family = 'permissive'").explain()
    plans = capsys.readouterr().out
    assert plans.count("ArrowEvalPython") == 2 and "Exchange" not in plans


@pytest.mark.parametrize("query", [queries.backoff_scores, queries.page_texts])
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    result = query(spark, small_dir)
    expected = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == sorted(expected)
