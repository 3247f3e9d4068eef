"""Language-model scoring with stupid backoff (Brants et al., EMNLP 2007), implemented as joins of n-gram tables.

The plan is relational: explode the documents into n-grams, aggregate them into hash-partitioned count tables, join
the n-grams to those tables, and aggregate per document. Shuffling one row per n-gram would move over ten times the
size of the corpus, so n-grams are packed into columnar blocks, one row per document shard, order and hash bucket.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, try_divide

from cohortlake.llm import blocks
from cohortlake.llm.runtime import prepare, iter_text_slices
from cohortlake.llm.words import (
    RaggedArray,
    hash_words,
    extend_ngram_hashes,
    lengths_to_offsets,
    split_words,
)
from cohortlake.session import materialize

# An n-gram key consists of its bucket and this many additional hash bits.
_KEY_BITS = 40

_SHARDS_SCHEMA = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
_NGRAMS_SCHEMA = "n int, bucket int, shard long, keys binary, counts binary"
_COUNTS_SCHEMA = "n int, bucket int, keys binary, counts binary"
_MATCHES_SCHEMA = "n int, bucket int, shard long, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, log10_score double, words_by_order array<long>"
)


@dataclass(frozen=True)
class BackoffSettings:
    """Settings for the n-gram ``order``, backoff ``penalty``, text bytes per shard and corpus words per bucket.

    The number of buckets grows with the corpus, so the probability of an n-gram key collision stays at
    ``bucket_words / 2**40``, two in a million, regardless of corpus size.
    """

    order: int = 3
    penalty: float = 0.4
    shard_bytes: int = 12 << 20
    bucket_words: int = 2_000_000


def score_documents(
    documents: DataFrame,
    training: DataFrame | None = None,
    settings: BackoffSettings = BackoffSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``words_by_order`` for each document.

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by the penalty for
    each backoff step. Unigrams use add-one smoothing. ``words_by_order[n]`` counts the words scored at order n, with
    out-of-vocabulary words at index 0. Counts come from all of ``training``. If it is omitted, ``documents`` are
    scored leave-one-out, since each document would otherwise match all of its own n-grams.

    Text that is null, empty or has no words gets 0 words, a score of 0 and a null perplexity. Rows with null or
    duplicate IDs are scored normally. Other columns are ignored, and empty input produces an empty result.
    """
    leave_one_out = training is None
    shards = _build_shards(documents, settings)
    training_shards = (
        shards
        if leave_one_out
        else _build_shards(training.selectExpr("null as doc_id", "text"), settings)
    )
    corpus_words = _count_words(training_shards)
    max_words = (
        corpus_words if leave_one_out else max(corpus_words, _count_words(shards))
    )
    buckets = min(max_words // settings.bucket_words + 1, 1 << 64 - _KEY_BITS)

    count_ngrams = functools.partial(
        _count_shard_ngrams, order=settings.order, buckets=buckets
    )
    ngrams = shards.mapInArrow(count_ngrams, _NGRAMS_SCHEMA)
    # A singleton n-gram appears in no other document, so leave-one-out scoring would never use its count.
    counts = (
        _build_count_tables(ngrams, least=2)
        if leave_one_out
        else _build_count_tables(
            training_shards.mapInArrow(count_ngrams, _NGRAMS_SCHEMA)
        )
    )
    matches = (
        ngrams.groupBy("n", "bucket")
        .cogroup(counts.groupBy("n", "bucket"))
        .applyInArrow(_join_bucket, _MATCHES_SCHEMA)
    )

    def score_shard(shard: pa.Table, shard_matches: pa.Table) -> pa.Table:
        return _sum_per_document(
            shard, shard_matches, buckets, corpus_words, leave_one_out, settings
        )

    scores = (
        shards.groupBy("shard")
        .cogroup(matches.groupBy("shard"))
        .applyInArrow(score_shard, _SCORES_SCHEMA)
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words")).alias("perplexity")
    return scores.select(
        "doc_id", "n_words", "log10_score", perplexity, "words_by_order"
    )


def _build_shards(documents: DataFrame, settings: BackoffSettings) -> DataFrame:
    """Tokenize the documents once and materialize them as one row per shard, each with a unique ID."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], settings.shard_bytes):
                vocabulary, words = split_words(texts)
                # Assign small IDs to frequent words for better compression.
                frequency_order = np.argsort(
                    -np.bincount(words.values, minlength=len(vocabulary)), kind="stable"
                )
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(texts)],
                            batch["doc_id"].slice(row_offset, len(texts)),
                        ),
                        "lengths": [words.lengths],
                        "n_words": [len(words.values)],
                        "vocabulary": [
                            hash_words(vocabulary)[frequency_order].tobytes()
                        ],
                        "words": [
                            blocks.compress(np.argsort(frequency_order)[words.values])
                        ],
                    }
                )
                row_offset += len(texts)

    prepare(documents.sparkSession)
    shards = documents.selectExpr(
        "cast(doc_id as long) as doc_id", "text as text"
    ).mapInArrow(tokenize_batches, _SHARDS_SCHEMA)
    return materialize(
        shards.withColumn("shard", monotonically_increasing_id()), "word-shards"
    )


def _count_words(shards: DataFrame) -> int:
    return shards.agg(F.sum("n_words")).first()[0] or 0


def _decode_shard_words(shards: pa.Table | pa.RecordBatch, row: int) -> RaggedArray:
    vocabulary = np.frombuffer(shards["vocabulary"][row].as_buffer(), np.uint64)
    words = vocabulary[blocks.decompress(shards["words"][row].as_buffer())]
    return RaggedArray(
        words, lengths_to_offsets(shards["lengths"][row].values.to_numpy())
    )


def _iter_ngram_keys(
    words: RaggedArray, order: int, buckets: int
) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each word, for each order from 1. The high bits hold the bucket."""
    hashes = words.values
    for n in range(1, order + 1):
        hashes = extend_ngram_hashes(hashes, words) if n > 1 else hashes
        yield ((hashes >> _KEY_BITS) % np.uint64(buckets) << _KEY_BITS) | (
            hashes & np.uint64((1 << _KEY_BITS) - 1)
        )


def _count_shard_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within each shard, so even a hot key produces only one entry per shard."""
    for batch in batches:
        for row, shard_id in enumerate(batch["shard"].to_pylist()):
            for n, ngram_keys in enumerate(
                _iter_ngram_keys(_decode_shard_words(batch, row), order, buckets),
                start=1,
            ):
                keys, counts = np.unique(ngram_keys, return_counts=True)
                bucket_ids, bucket_sizes = np.unique(
                    keys >> _KEY_BITS, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "n": np.full(len(bucket_ids), n, np.int32),
                        "bucket": bucket_ids.astype(np.int32),
                        "shard": np.full(len(bucket_ids), shard_id),
                        "keys": blocks.pack_ascending(
                            RaggedArray(keys, lengths_to_offsets(bucket_sizes))
                        ),
                        "counts": blocks.pack(
                            RaggedArray(counts, lengths_to_offsets(bucket_sizes))
                        ),
                    }
                )


def _build_count_tables(ngrams: DataFrame, least: int = 1) -> DataFrame:
    """Return the sorted keys and counts of n-grams occurring ``least`` or more times, per order and bucket."""

    def count_bucket(bucket: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            blocks.unpack_ascending(bucket["keys"]).values, return_inverse=True
        )
        counts = np.bincount(key_indices, blocks.unpack(bucket["counts"]).values)
        is_frequent = counts >= least
        offsets = np.array([0, is_frequent.sum()])
        table = bucket.select(["n", "bucket"]).slice(0, 1)
        table = table.append_column(
            "keys", blocks.pack_ascending(RaggedArray(keys[is_frequent], offsets))
        )
        return table.append_column(
            "counts", blocks.pack(RaggedArray(counts[is_frequent], offsets))
        )

    return ngrams.groupBy("n", "bucket").applyInArrow(count_bucket, _COUNTS_SCHEMA)


def _join_bucket(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    """Left join one bucket's n-grams to its count table. Counts are returned in key order, so keys are omitted."""
    lookup_keys = blocks.unpack_ascending(ngrams["keys"])
    keys = np.append(blocks.unpack_ascending(table["keys"]).values, ~np.uint64(0))
    counts = np.append(blocks.unpack(table["counts"]).values, np.uint64(0))
    indices = np.searchsorted(keys, lookup_keys.values)
    matched_counts = RaggedArray(
        counts[indices] * (keys[indices] == lookup_keys.values), lookup_keys.offsets
    )
    return ngrams.select(["n", "bucket", "shard"]).append_column(
        "counts", blocks.pack(matched_counts)
    )


def _sum_per_document(
    shard: pa.Table,
    matches: pa.Table,
    buckets: int,
    corpus_words: int,
    leave_one_out: bool,
    settings: BackoffSettings,
) -> pa.Table:
    words = _decode_shard_words(shard, 0)
    num_docs = len(words.lengths)
    doc_indices = words.owners.astype(np.int32)
    max_orders = np.minimum(words.places + 1, settings.order).astype(np.int8)
    matches = matches.sort_by("bucket")
    for n, ngram_keys in enumerate(
        _iter_ngram_keys(words, settings.order, buckets), start=1
    ):
        key_indices = np.unique(ngram_keys, return_inverse=True)[1]
        counts = blocks.unpack(
            matches.filter(pc.field("n") == n)["counts"]
        ).values.view(np.int64)[key_indices]
        if leave_one_out:
            counts = np.maximum(
                counts - _count_occurrences(key_indices * num_docs + doc_indices), 0
            )
        if n == 1:
            training_words = corpus_words - words.lengths * leave_one_out
            scores = (counts + 1) / (training_words[doc_indices] + 1)
            orders = (counts > 0).astype(np.int8)
        else:
            # An n-gram's count can exceed its context's count only through a hash collision.
            counts = np.minimum(counts, context_counts)
            is_known = (counts > 0) & (max_orders >= n)
            scores[is_known], orders[is_known] = (
                counts[is_known] / context_counts[is_known],
                n,
            )
        context_counts = np.roll(counts, 1)
    log_scores = np.log10(scores) + (max_orders - np.maximum(orders, 1)) * math.log10(
        settings.penalty
    )
    num_orders = settings.order + 1
    words_by_order = np.bincount(
        doc_indices * num_orders + orders, minlength=num_docs * num_orders
    )
    return pa.table(
        {
            "doc_id": shard["doc_ids"][0].values,
            "n_words": words.lengths,
            "log10_score": np.bincount(doc_indices, log_scores, num_docs).astype(
                np.float64
            ),
            "words_by_order": pa.ListArray.from_arrays(
                np.arange(num_docs + 1, dtype=np.int32) * num_orders, words_by_order
            ),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each element, aligned with ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
