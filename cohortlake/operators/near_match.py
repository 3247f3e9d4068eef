"""Match strings at edit distance 1 without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

# A signature's ``_at`` holds the character position for a substitution, otherwise one of these sentinels.
_KNOWN_IS_LONGER = -1
_KNOWN_IS_SHORTER = -2


def find_one_edit_matches(
    unknown: DataFrame, known: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    """Count the ``known`` strings one edit from each ``unknown`` one (``matches``), with their minimum ``label_col``.

    An edit inserts, deletes or substitutes one code point. Each input must be deduplicated, and the two disjoint.

    Each string is expanded into single-character deletion signatures, such that two strings share exactly one
    signature if they are one edit apart and none otherwise. The known side is aggregated by signature before the
    join, so the cost scales with string length rather than with the number of matches.
    """
    known_signatures = (
        _build_deletion_signatures(
            known.select(text_col, label_col),
            text_col,
            _KNOWN_IS_LONGER,
            _KNOWN_IS_SHORTER,
        )
        .groupBy("_at", "_rest")
        .agg(count("*").alias("matches"), F.min(label_col).alias(label_col))
    )
    return (
        _build_deletion_signatures(
            unknown.select(text_col), text_col, _KNOWN_IS_SHORTER, _KNOWN_IS_LONGER
        )
        .join(known_signatures, ["_at", "_rest"])
        .groupBy(text_col)
        .agg(F.sum("matches").alias("matches"), F.min(label_col).alias(label_col))
    )


def _build_deletion_signatures(
    df: DataFrame, text_col: str, longer_tag: int, shorter_tag: int
) -> DataFrame:
    """Explode each string into its deletion signatures; position 0 is the unmodified string.

    Deleting any character in a run of repeats gives the same variant, so only the first gets ``longer_tag``.
    """
    value = col(text_col)
    position = col("_position")
    variant = when(position == 0, value).otherwise(overlay(value, lit(""), position, 1))
    is_run_start = (position == 1) | (
        substring(value, position, 1) != substring(value, position - 1, 1)
    )
    tags = (
        when(position == 0, array(lit(shorter_tag)))
        .when(is_run_start, array(position, lit(longer_tag)))
        .otherwise(array(position))
    )
    return (
        df.withColumn("_position", explode(sequence(lit(0), length(value))))
        .withColumn("_rest", _digest(variant))
        .select(*df.columns, "_rest", explode(tags).alias("_at"))
    )


def _digest(text: Column) -> Column:
    """Hash ``text`` to 128 bits so shuffle size does not grow quadratically with string length."""
    return struct(xxhash64(text).alias("low"), xxhash64(lit(1), text).alias("high"))
