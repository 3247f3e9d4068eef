"""End-to-end tests of the five pipeline stages, with test cases for each. The corpus and its insults are synthetic."""

import pytest

import corpus_pipeline
from cohortlake.session import materialize
from tests.llm.support import EDGE_CASE_ROWS, TextGenerator, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_df(spark, schema, tables.get(name, [])).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    text_gen = TextGenerator(1)
    other_lang_gen = TextGenerator(
        2, "sch ung ein ver zei ten kra öl".split(), "der die und von".split()
    )
    benchmark_text = text_gen.text(30)
    texts = [text_gen.text(60) for _ in range(200)] + [
        f"{text_gen.text(30)} idiot {text_gen.text(30)}" for _ in range(40)
    ]
    texts += [
        texts[0],
        texts[1].upper(),
        f"{text_gen.text(40)} {benchmark_text} {text_gen.text(9)}",
    ]
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(texts)] + [
        (300 + n, other_lang_gen.text(60), "bb") for n in range(50)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS[:5]] + [
        rows[2],
        (None, text_gen.text(60), None),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, corpus):
    conflicting_columns = (
        "lang_rejected",
        "toxicity",
        "contaminated",
        "document",
        "leader",
        "length",
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet"), *conflicting_columns
    )
    expected = collect_rows(docs_df)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages,
        ([-1, -2, -3, -4], range(200, 240), [240, 241, 2], [242]),
        strict=True,
    ):
        for doc_id in dropped_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        filtered_df = materialize(stage(spark, docs_df, corpus), name)
        assert filtered_df.columns == docs_df.columns
        assert_same_rows(collect_rows(filtered_df), expected)
        docs_df = filtered_df
    assert_same_rows(
        collect_rows(
            packing_stage(spark, docs_df, corpus).filter("piece = 0"), "doc_id"
        ),
        [row[:1] for row in expected],
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
