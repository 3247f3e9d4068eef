"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from cohortlake.llm.runtime import prepare, iter_text_slices
from cohortlake.llm.words import (
    RaggedArray,
    WordCache,
    arrow_to_bytes,
    bytes_to_arrow,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 4096

# Possible first bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def tokenize_pieces(
    documents_df: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit token ids. ``eos_token_id`` is appended to every document, so a null or empty
    text yields one token. Only documents longer than ``capacity`` are split, and the first piece holds the remainder.
    Every row is tokenized, including those with a null or duplicate ``doc_id``; other columns are ignored.
    ``tokenizer_file`` is read on the driver and broadcast to the executors. It defaults to the byte-level vocabulary
    in ``TOKENIZER_DIR``.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    broadcast_encoder = prepare(documents_df.sparkSession).sparkContext.broadcast(
        CachingEncoder(tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"].slice(offset, len(texts)),
                    broadcast_encoder.value.encode(texts),
                    capacity,
                    eos_token_id,
                )
                offset += len(texts)

    texts_df = documents_df.selectExpr("cast(doc_id as long) as doc_id", "text as text")
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    A byte-level tokenizer never merges across the space that starts a word, so a text's ids are the concatenation of
    its words' ids. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._cache = WordCache(_ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        data, offsets = arrow_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions[self._starts_word[data[space_positions + 1]]]] = (
            True
        )
        # Never split at a trailing space: the byte after it belongs to the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = bytes_to_arrow(data, boundaries).dictionary_encode()
        word_indices = RaggedArray(
            dict_encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )
        ids = self._cache.results(dict_encoded.dictionary, self._ids_of)
        return word_indices.expand(
            RaggedArray(
                ids.flatten().to_numpy(),
                lengths_to_offsets(ids.value_lengths().to_numpy()),
            )
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        batches = (
            words.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        chunks = [
            pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            for encodings in encoded_batches
        ]
        return pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _starts_word(self) -> np.ndarray:
        """Lookup table by byte value: whether it is safe to split before a space followed by that byte."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        can_split_on_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and self._tokenizer.normalizer is None
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )
        is_word_start = np.full(256, can_split_on_words)
        is_word_start[
            [
                *_WHITE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        return is_word_start


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, tokens.offsets[1:], eos_token_id)
    doc_lengths = tokens.lengths + 1
    piece_counts = -(-doc_lengths // capacity)
    pieces = RaggedArray(
        np.arange(piece_counts.sum()), lengths_to_offsets(piece_counts)
    )
    doc_indices = pieces.owners
    piece_indices = pieces.places
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": bytes_to_arrow(
                ids.view(np.uint8),
                lengths_to_offsets(ends - starts) * ID_TYPE.itemsize,
                pa.binary(),
            ),
        }
    )
