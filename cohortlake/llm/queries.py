"""Entry points that run each operator with its default settings on the full tables in a folder.

The folder holds ``documents``, ``pages``, ``conversations``, ``benchmark`` and ``labels``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.backoff import score_documents
from cohortlake.llm.bits import to_hex
from cohortlake.llm.chat import format_turns, parse_turns, unescape
from cohortlake.llm.decontamination import find_leaks
from cohortlake.llm.extraction import extract_main_text
from cohortlake.llm.fingerprints import (
    add_fingerprints,
    count_neighbours,
    hamming_similarity,
)
from cohortlake.llm.language import identify_language, learn_dictionaries
from cohortlake.llm.licenses import scan_licenses
from cohortlake.llm.near_duplicates import group_near_duplicates
from cohortlake.llm.packing import assemble_sequences, pack
from cohortlake.llm.runtime import prepare
from cohortlake.llm.tokens import tokenize_pieces
from cohortlake.llm.toxicity import (
    THRESHOLD,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity,
)
from cohortlake.session import materialize

_AUDITS_PER_BATCH = 4096
_CHAT_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "complete": pa.bool_(),
    }
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return prepare(spark).read.parquet(f"{folder}/{table_name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def chat_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation turn as text segments with loss mask flags."""
    return format_turns(read_table(spark, folder, "conversations"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the number of other documents within Hamming distance 3."""
    fingerprints = add_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )
    return count_neighbours(materialize(fingerprints, "fingerprints"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest LCS overlap."""
    leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "contaminated",
        "nvl(array_max(leaks.lcs_share), 0d) as lcs_share",
        "leaks",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses, most restrictive license family and matching sentences."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "licenses", "license_family", "license_sentences")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (a third of the labels)."""
    documents = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = train_toxicity(
        sample_labelled_texts(
            documents, read_table(spark, folder, "labels").where(~held_out)
        )
    )
    return score_toxicity(documents, model, into="score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return packing_layout(read_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed sequences with their token ids and the start offset of each document piece."""
    return assemble_sequences(
        pack(tokenize_pieces(read_table(spark, folder, "documents")))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near duplicates."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language with dictionaries trained without the ``held_out`` fold (a fifth of rows)."""
    documents = read_table(spark, folder, "documents")
    held_out = _fold(5) == 0
    dictionaries = learn_dictionaries(
        documents.where(~held_out).select("doc_id", "lang", "text")
    )
    return identify_language(
        documents.withColumn("held_out", held_out), dictionaries
    ).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_score as score",
        "lang_margin as margin",
        "lang_rejected as rejected",
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model of the corpus."""
    return score_documents(read_table(spark, folder, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each piece's token ids with a CRC32 checksum."""
    return pack(
        tokenize_pieces(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def chat_audit(conversations: DataFrame) -> DataFrame:
    """Format each conversation, then parse and hash the output for round-trip validation.

    ``turns_sha256`` covers the marker-delimited turns and ``loss_sha256`` the text included in the loss, so both can
    be checked against the source. Hashing is sequential, so a conversation's turns stream through one task in order.
    """
    prepare(conversations.sparkSession)
    turns = format_turns(conversations.repartition("conv_id"), stretch_turns=None)
    sorted_turns = turns.sortWithinPartitions("conv_id", "position")
    return sorted_turns.mapInArrow(
        _audit_conversations, from_arrow_schema(_CHAT_AUDIT_SCHEMA)
    )


def compute_revision_similarity(revisions: DataFrame) -> DataFrame:
    """Compute the Hamming similarity of each ``text`` to its ``edited_text`` and to the text referenced by ``next_id``.

    ``neighbours`` counts the other rows whose text fingerprints are within the default radius.
    """
    fingerprints = add_fingerprints(
        add_fingerprints(revisions), "edited_text", "edited_fingerprint"
    ).selectExpr(
        "doc_id",
        "next_id",
        "cast(nvl(length(text), 0) as long) as n_chars",
        "sha2(nvl(edited_text, ''), 256) as edited_sha256",
        "fingerprint",
        "edited_fingerprint",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    next_fingerprints = fingerprints.selectExpr(
        "doc_id as next_id", "fingerprint as next_fingerprint"
    ).dropDuplicates(["next_id"])
    return (
        count_neighbours(fingerprints)
        .join(next_fingerprints, "next_id", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            to_hex("fingerprint").alias("fingerprint"),
            to_hex("edited_fingerprint").alias("edited_fingerprint"),
            hamming_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
                "near_edited"
            ),
            hamming_similarity(col("fingerprint"), col("next_fingerprint")).alias(
                "near_next"
            ),
            "neighbours",
        )
    )


def _fold(num_folds: int) -> Column:
    """Assign an evaluation fold by hashing ``doc_id``. Null ids get -1, so they are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(-1))


def _audit_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    audits = (
        {"conv_id": conv_id, **_audit_conversation(conv_turns)}
        for conv_id, conv_turns in itertools.groupby(
            turns, lambda turn: turn["conv_id"]
        )
    )
    for rows in itertools.batched(audits, _AUDITS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, _CHAT_AUDIT_SCHEMA)


def _audit_conversation(turns: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    audit = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        loss_text = unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        for role, text in parse_turns(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            audit["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        audit["loss_chars"] += len(loss_text)
        audit["formatted_chars"] += len(formatted_text)
        audit["in_order"] &= turn["in_order"]
        audit["complete"] = turn["may_end"]
    return audit | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
