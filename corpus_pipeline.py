"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory, from which it may load
training or reference data. All stages but the last only filter documents, leaving the schema and the remaining rows
unchanged. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cohortlake.llm.decontamination import find_leaks
from cohortlake.llm.language import identify_language, learn_dictionaries
from cohortlake.llm.near_duplicates import drop_near_duplicates
from cohortlake.llm.queries import packing_layout, read_table
from cohortlake.llm.toxicity import (
    THRESHOLD,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity,
)
from cohortlake.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous or whose text is null, empty or contains no letters."""
    dictionaries = learn_dictionaries(
        read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    )
    return (
        identify_language(_nest_source_row(docs), dictionaries)
        .filter("not lang_rejected")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    model = train_toxicity(
        sample_labelled_texts(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        )
    )
    return (
        score_toxicity(_nest_source_row(docs), model)
        .filter(col("toxicity") < THRESHOLD)
        .select("document.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID per near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a ``benchmark`` item. Null and empty texts are kept."""
    flagged = find_leaks(_nest_source_row(docs), read_table(spark, sf_dir, "benchmark"))
    return flagged.filter("not contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk to a training sequence and offset."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct to avoid name collisions with operator columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
