"""Document fingerprints: Charikar's weighted SimHash, searched with the permuted tables of Manku et al. (WWW 2007)."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    struct,
    when,
)

from cohortlake.llm.bits import build_block_masks, apply_masks, compute_simhash
from cohortlake.llm.runtime import make_text_udf
from cohortlake.llm.words import (
    RaggedArray,
    extend_ngram_hashes,
    mix64,
    hash_text_words,
)
from cohortlake.operators.joins import lookup_join
from cohortlake.session import materialize

# Number of hash bits that identify a term within a text. The remaining sort key bits hold the text's index.
_TERM_BITS = 44


def add_fingerprints(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    term_words: int = 2,
) -> DataFrame:
    """Add the 64-bit SimHash of the full text in ``text_col`` as the long column ``output_col``.

    Terms are n-grams of ``term_words`` words. Each distinct term adds its weight for the set bits of its hash and
    subtracts it for the others. Weights are log-scaled term frequencies, so a repeated phrase cannot dominate.
    They do not depend on corpus statistics, so fingerprints are comparable across runs.

    Null, empty or wordless text hashes to 0. All rows are preserved, including duplicates, and an existing
    ``output_col`` is overwritten.
    """
    fingerprint_udf = make_text_udf(
        df.sparkSession,
        functools.partial(_compute_fingerprints, term_words=term_words),
        "long",
    )
    return df.withColumn(output_col, fingerprint_udf(text_col))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / 64


def find_near_pairs(
    df: DataFrame, radius: int = 3, rows_per_shard: int = 256
) -> DataFrame:
    """Find all pairs of distinct fingerprints within Hamming distance ``radius``.

    Each pair appears once, with ``fingerprint`` < ``other``, along with its ``distance``. Rows that share a fingerprint
    are deduplicated rather than expanded into pairs. Null fingerprints are ignored.
    """
    neighbours_df = _find_neighbours(_group_by_fingerprint(df), radius, rows_per_shard)
    pairs_df = neighbours_df.select(
        "fingerprint", explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs_df.withColumn("distance", expr("bit_count(fingerprint ^ other)"))


def count_neighbours(
    df: DataFrame, radius: int = 3, rows_per_shard: int = 256
) -> DataFrame:
    """Add ``neighbours``, the number of other rows whose ``fingerprint`` is within Hamming distance ``radius``.

    The count is exact and is computed without materialising pairs. It is null for a null fingerprint. ``df`` is
    scanned twice, so pass persisted fingerprints.
    """
    fingerprint_counts_df = _group_by_fingerprint(df)
    near_counts_df = _find_neighbours(
        fingerprint_counts_df, radius, rows_per_shard
    ).selectExpr(
        "fingerprint",
        "aggregate(near, 0L, (total, other) -> total + other.copies) as found",
    )
    partial_counts_df = near_counts_df.unionByName(
        fingerprint_counts_df.selectExpr("fingerprint", "copies - 1 as found")
    )
    totals_df = partial_counts_df.groupBy("fingerprint").agg(
        F.sum("found").alias("neighbours")
    )
    return lookup_join(df.drop("neighbours"), totals_df, "fingerprint")


def _compute_fingerprints(texts: pa.Array, term_words: int) -> pa.Array:
    words = hash_text_words(texts)
    ngram_hashes = words.values
    for _ in range(term_words - 1):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, words)
    occurrences = (words.owners.astype(np.uint64) << _TERM_BITS) | (
        ngram_hashes >> 64 - _TERM_BITS
    )
    keys, counts = np.unique(occurrences, return_counts=True)
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint64) << _TERM_BITS
    )
    hashes = mix64(keys & np.uint64((1 << _TERM_BITS) - 1))
    return pa.array(
        compute_simhash(
            RaggedArray(hashes, offsets), np.rint(16 * (1 + np.log(counts)))
        )
    )


def _group_by_fingerprint(df: DataFrame) -> DataFrame:
    fingerprint_counts_df = (
        df.filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(count("*").alias("copies"))
    )
    return materialize(fingerprint_counts_df, "fingerprint-classes")


def _find_neighbours(
    fingerprint_counts_df: DataFrame, radius: int, rows_per_shard: int
) -> DataFrame:
    """Return partial neighbour lists (``near``) per ``fingerprint`` that together contain each neighbour once.

    Each permuted table buckets fingerprints by a different combination of bit blocks. Key length grows with the corpus
    to limit collisions between unrelated fingerprints. Skewed buckets with more than ``rows_per_shard`` near-duplicates
    are sharded, and each pair of shards is compared separately, so no task collects more than two shards into one row.
    """
    masks = build_block_masks(
        radius, key_bits=max(fingerprint_counts_df.count().bit_length() - 2, 16)
    )
    entries_df = fingerprint_counts_df.select(
        "*",
        posexplode(apply_masks("fingerprint", masks)).alias("permutation", "prefix"),
    )
    bucket_keys = ["permutation", "prefix"]
    skewed_df = (
        entries_df.groupBy(*bucket_keys)
        .agg(ceil(count("*") / rows_per_shard).alias("shards"))
        .filter("shards > 1")
    )
    shard_pairs_df = (
        lookup_join(entries_df, skewed_df, bucket_keys)
        .fillna({"shards": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), shards) as shard",
            "explode(sequence(0, shards - 1)) as partner",
        )
        .groupBy(
            *bucket_keys,
            least("shard", "partner").alias("low"),
            greatest("shard", "partner").alias("high"),
        )
        .agg(collect_list(struct("fingerprint", "copies", "shard")).alias("members"))
        .filter("size(members) > 1")
    )

    def is_canonical_match(candidate: Column) -> Column:
        diff_bits = col("fingerprint").bitwiseXOR(candidate["fingerprint"])
        first_table = coalesce(
            *(when(diff_bits.bitwiseAND(mask) == 0, i) for i, mask in enumerate(masks))
        )
        in_shard_pair = (col("low") == col("high")) | (
            col("shard") != candidate["shard"]
        )
        return (
            bit_count(diff_bits).between(1, radius)
            & in_shard_pair
            & (first_table == col("permutation"))
        )

    return shard_pairs_df.select("*", inline("members")).select(
        "fingerprint", F.filter("members", is_canonical_match).alias("near")
    )
