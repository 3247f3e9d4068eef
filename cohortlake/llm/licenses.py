"""Licence detection by sentence matching, based on German et al. (ASE 2010).

A UDF maps each text to the IDs of its known sentences; the rules are then matched using native Spark expressions.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from cohortlake.llm.license_rules import (
    FAMILIES,
    KEYWORDS,
    NEGATION,
    RULES,
    SENTENCE_PATTERNS,
    SYNONYMS,
    LicenseRule,
)
from cohortlake.llm.runtime import make_text_udf

# A single newline is not a sentence boundary, because notices are line-wrapped. Neither is the dot in "v. 2.0".
_SENTENCE_END = re.compile(r"(?<!\b[vV])[.!?](?=\s)(?<![!?]{2})|\n\s*\n")
_PUNCTUATION = re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+")
_KEYWORD_PATTERN = "|".join(KEYWORDS)


def scan_licenses(
    documents_df: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_family`` based on each document's full text.

    ``license_sentences`` lists the IDs of the known sentences in text order. Rules are applied in order, each consuming
    the ID sequences it matches, and ``licenses`` lists the distinct matched licences in text order.
    ``license_family`` is the most restrictive of their families. Case, punctuation, comment markers, line wrapping
    and negated sentences are ignored.

    Texts without a notice, including null or empty ones, get two empty arrays and a null family. All rows are
    preserved, including duplicates, and existing output columns are overwritten.
    """
    sentence_ids = make_text_udf(
        documents_df.sparkSession, _find_known_sentences, "array<string>"
    )("text")
    rule_indices = _match_rules(col("license_sentences"), rules)
    names = lit([rule.license for rule in rules])
    ranks = lit([FAMILIES.index(rule.family) for rule in rules])
    return documents_df.withColumn("license_sentences", sentence_ids).withColumns(
        {
            "licenses": array_distinct(transform(rule_indices, lambda i: names[i])),
            "license_family": get(
                lit(list(FAMILIES)),
                array_max(transform(rule_indices, lambda i: ranks[i])),
            ),
        }
    )


def normalise(sentence: str) -> str:
    """Lowercase the sentence, strip punctuation and replace synonyms with their canonical form."""
    sentence = _PUNCTUATION.sub(" ", sentence.lower())
    for pattern, replacement in SYNONYMS.items():
        sentence = re.sub(rf"\b(?:{pattern})", replacement, sentence).replace("  ", " ")
    return sentence.strip()


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of matching rules. Each match is replaced by its rule index so later rules cannot reuse it."""
    patterns = array(
        *(
            struct(lit(_build_rule_pattern(rule)), lit(f"#{i}"))
            for i, rule in enumerate(rules)
        )
    )
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    replaced = aggregate(
        patterns,
        sequence,
        lambda acc, rule: regexp_replace(acc, rule["col1"], rule["col2"]),
    )
    tagged_sequence = when(size(sentence_ids) > 0, replaced).otherwise("")
    return regexp_extract_all(tagged_sequence, lit(r"#(\d+)")).cast("array<int>")


def _build_rule_pattern(rule: LicenseRule) -> str:
    tokens = rule.sequence.split()
    return "".join(
        rf"(?:<\Q{token.rstrip('?')}\E>)" + "?" * token.endswith("?")
        for token in tokens
    )


def _find_known_sentences(texts: pa.Array) -> pa.Array:
    sentence_ids: list[list[str]] = [[] for _ in range(len(texts))]
    for row_idx in np.flatnonzero(
        pc.match_substring_regex(texts, _KEYWORD_PATTERN, ignore_case=True)
    ):
        sentence_ids[row_idx].extend(_iter_sentence_ids(texts[row_idx].as_py()))
    return pa.array(sentence_ids, pa.list_(pa.string()))


def _iter_sentence_ids(text: str) -> Iterator[str]:
    sentence_ids = list(SENTENCE_PATTERNS)
    for sentence in _SENTENCE_END.split(text):
        if re.search(_KEYWORD_PATTERN, sentence.lower()):
            normalised = normalise(sentence)
            for match in _compile_sentence_regex().finditer(normalised):
                if not re.search(
                    NEGATION, normalised[max(match.start() - 60, 0) : match.start()]
                ):
                    yield sentence_ids[match.lastindex - 1]


@functools.cache
def _compile_sentence_regex() -> re.Pattern:
    return re.compile(
        r"\b(?:"
        + "|".join(f"({pattern})" for pattern in SENTENCE_PATTERNS.values())
        + r")\b"
    )
