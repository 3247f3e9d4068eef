"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

import functools
import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from cohortlake.llm.runtime import (
    prepare,
    sample_texts,
    make_text_udf,
    iter_text_slices,
    with_fields,
)
from cohortlake.llm.words import lengths_to_offsets, split_words

UNDETERMINED = "und"

# Compress long texts in segments; otherwise back-references into the text itself would outweigh any dictionary.
_SEGMENT_BYTES = 4096

# Overhead of a zstandard frame, excluding its payload.
_FRAME_BYTES = 9

# Dictionaries are built from snippets of this length so that they cover many texts.
_SNIPPET_BYTES = 256

# Each increase in the margin by this amount halves the gap between the score and 1.
_HALVING_MARGIN = 0.03


def learn_dictionaries(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    dictionary_bytes: int = 1 << 18,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each non-null ``lang`` from up to ``texts_per_language`` sampled texts.

    Only ``text`` and ``lang`` are used for training; other columns only distinguish duplicates during sampling.
    Languages whose sample contains no letters are omitted.
    """
    prepare(labelled_df.sparkSession)

    def build_dictionary(sample: pa.Table) -> pa.Table:
        texts = [
            text
            for batch in iter_text_slices(sample["text"].combine_chunks())
            for text in _normalise_texts(batch)
        ]
        snippets = {
            snippet
            for text in texts
            for snippet in _split_into_chunks(text, _SNIPPET_BYTES)
        }
        content = b"".join(
            sorted(snippets, key=lambda snippet: (zlib.crc32(snippet), snippet))
        )[:dictionary_bytes]
        return pa.table({"lang": sample["lang"].slice(0, 1), "content": [content]})

    sample_df = sample_texts(labelled_df, "lang", texts_per_language)
    dictionaries_df = (
        sample_df.groupBy("lang")
        .applyInArrow(build_dictionary, "lang string, content binary")
        .filter(length("content") > 0)
    )
    return {
        language: bytes(content)
        for language, content in sorted(dictionaries_df.collect())
    }


def identify_language(
    documents_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 6,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin``, ``lang_score`` and ``lang_rejected`` based on each document's full text.

    ``lang_pred`` is the language that compresses the text's words best, with ties broken alphabetically. The margin is
    the fraction of bytes saved relative to the runner-up, or to no dictionary if only one language is known. The
    score increases with the margin from 0 to 1, and predictions with a margin below ``min_margin`` are rejected.

    If the text is null, empty or has no letters, or if no language is known, the row is labelled ``und``, scored 0 and
    rejected. All rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(
        LanguageClassifier(dictionaries, min_margin, level)
    )
    return_type = "struct<lang_pred: string, lang_score: double, lang_rejected: boolean, lang_margin: double>"
    classify_udf = make_text_udf(
        documents_df.sparkSession,
        lambda texts: broadcast_model.value.classify(texts),
        return_type,
    )
    return with_fields(documents_df, classify_udf("text"))


class LanguageClassifier:
    """Classify texts using per-language compression dictionaries, which are precomputed once per worker."""

    def __init__(
        self, dictionaries: Mapping[str, bytes], min_margin: float, level: int
    ) -> None:
        self._dictionaries = dict(sorted(dictionaries.items()))
        self._min_margin = min_margin
        self._level = level

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, score, rejection flag and margin for a batch of texts."""
        segmented = [
            _split_into_chunks(text, _SEGMENT_BYTES) for text in _normalise_texts(texts)
        ]
        compressed_sizes = np.array(
            [
                [
                    sum(
                        len(compressor.compress(segment)) - _FRAME_BYTES
                        for segment in text
                    )
                    for text in segmented
                ]
                for compressor in self._compressors
            ]
        )
        num_languages = len(self._dictionaries)
        is_classifiable = (compressed_sizes[0] > 0) & (num_languages > 0)
        best_size, runner_up_size = (
            np.sort(compressed_sizes, axis=0)[:2]
            if num_languages > 1
            else compressed_sizes
        )
        margins = np.where(
            is_classifiable,
            np.maximum(1 - best_size / np.maximum(runner_up_size, 1), 0),
            0.0,
        )
        label_indices = np.where(
            is_classifiable,
            compressed_sizes[: max(num_languages, 1)].argmin(axis=0),
            num_languages,
        )
        return pa.StructArray.from_arrays(
            [
                pa.array([*self._dictionaries, UNDETERMINED]).take(label_indices),
                1 - 0.5 ** (margins / _HALVING_MARGIN),
                ~is_classifiable | (margins < self._min_margin),
                margins,
            ],
            ["lang_pred", "lang_score", "lang_rejected", "lang_margin"],
        )

    @functools.cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """Return one compressor per language, padded to at least two with dictionary-free compressors."""
        dictionaries = [
            zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            for content in self._dictionaries.values()
        ]
        for dictionary in dictionaries:
            dictionary.precompute_compress(level=self._level)
        return [
            zstandard.ZstdCompressor(
                level=self._level, dict_data=dictionary, write_content_size=False
            )
            for dictionary in dictionaries + [None] * (2 - len(dictionaries))
        ]


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, drop words without letters, and join and pad with single spaces (empty if none remain)."""
    vocabulary, words = split_words(texts)
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.values]
    offsets = lengths_to_offsets(has_letter)[words.offsets].astype(np.int32)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.take(words.values[has_letter])),
        " ",
    )
    return [
        text and b" " + text + b" " for text in joined.cast(pa.binary()).to_pylist()
    ]


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]
