"""Vectorized word splitting and hashing on flat arrays, so Python handles each distinct word only once per batch."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lowercases ASCII letters and maps non-alphanumeric ASCII to spaces. Multi-byte characters are unchanged.
_ASCII_FOLD = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Return the same rows with each value ``v`` replaced by all the values in row ``v`` of ``lookup``."""
        lengths = lookup.lengths[self.values]
        expanded_offsets = lengths_to_offsets(lengths)
        source_indices = np.repeat(
            lookup.offsets[self.values] - expanded_offsets[:-1], lengths
        )
        source_indices += np.arange(len(source_indices))
        return RaggedArray(
            lookup.values[source_indices], expanded_offsets[self.offsets]
        )


class WordCache:
    """Cache for an expensive per-word function, holding results of Arrow type ``kind`` up to ``capacity`` bytes.

    Entries are stored in two Arrow arrays, which use a fraction of the memory of a dict of Python objects.
    """

    def __init__(self, kind: pa.DataType, capacity: int = 16 << 20) -> None:
        self._words = pa.array([], pa.string())
        self._results = pa.array([], kind)
        self._capacity = capacity

    def results(
        self, vocabulary: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each word, passing only cache misses to ``compute``. The words must be distinct."""
        matches = pc.index_in(self._words, vocabulary)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        cached = self._results.filter(matches.is_valid())
        computed = compute(new_words)
        if (
            sum(
                array.nbytes
                for array in (self._words, self._results, new_words, computed)
            )
            <= self._capacity
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = pa.concat_arrays([self._results, computed])
        source_indices = np.empty(len(vocabulary), np.int64)
        source_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(vocabulary)
        )
        return pa.concat_arrays([cached, computed]).take(source_indices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def arrow_to_bytes(array: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a string or binary array, which must not contain nulls."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_arrow(
    data: np.ndarray | bytes, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on ASCII whitespace, returning the token vocabulary and each text's indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    dict_encoded = tokens.values.filter(is_non_empty).dictionary_encode()
    return dict_encoded.dictionary, RaggedArray(
        dict_encoded.indices.to_numpy(),
        lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts into words, returning the vocabulary and each text's indices into it.

    A word is a lowercased sequence of letters, marks and digits. ASCII is normalized byte by byte first, and the
    slower Unicode rules are then applied only to the vocabulary.
    """
    data, offsets = arrow_to_bytes(texts)
    tokens, tokens_by_text = split_at_spaces(
        bytes_to_arrow(data.tobytes().translate(_ASCII_FOLD), offsets)
    )
    vocabulary, words_by_token = split_at_spaces(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+", " ")
    )
    return vocabulary, tokens_by_text.expand(words_by_token)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_text_words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text."""
    vocabulary, word_indices = split_words(texts)
    return RaggedArray(
        hash_words(vocabulary)[word_indices.values], word_indices.offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: RaggedArray
) -> np.ndarray:
    """Compute the hashes of the (n+1)-grams ending at each word from those of the n-grams.

    An n-gram that would extend before the start of its text is padded with a start marker.
    """
    prefix_hashes = np.roll(ngram_hashes, 1)
    prefix_hashes[word_hashes.offsets[:-1][word_hashes.lengths > 0]] = 1
    return mix64(mix64(prefix_hashes) + word_hashes.values)
