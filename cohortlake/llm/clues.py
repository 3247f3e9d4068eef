"""Exact-match candidate filters for texts that may share an n-gram or a long word subsequence with an item."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohortlake.llm.words import RaggedArray, lengths_to_offsets

# Number of leading hash bits in the prefilter, which rejects most of a text's n-grams.
_PREFILTER_BITS = 22

# Approximate number of (item, position) pairs held in memory at once.
_PAIRS_PER_BATCH = 1 << 19


class NgramFilter:
    """Index of each item's ``length``-word n-grams. A match requires ``needed`` to start within ``span`` words."""

    def __init__(
        self,
        length: int,
        ngram_hashes: np.ndarray,
        items: np.ndarray,
        needed: np.ndarray,
        span: np.ndarray,
    ) -> None:
        self._length = length
        self._needed = needed
        self._span = span
        self._runs, ngram_ids = np.unique(ngram_hashes, return_inverse=True)
        items, ngram_ids = np.divmod(np.unique(items << 32 | ngram_ids), 1 << 32)
        self._own = RaggedArray(
            ngram_ids, lengths_to_offsets(np.bincount(items, minlength=len(needed)))
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._runs >> 64 - _PREFILTER_BITS] = True

    @classmethod
    def of_runs(cls, items: RaggedArray, length: int) -> NgramFilter:
        """Build a filter that matches any ``length`` consecutive words of an item."""
        starts = np.flatnonzero(items.places + length <= items.lengths[items.owners])
        ones = np.ones_like(items.lengths)
        return cls(
            length,
            _hash_word_windows(items.values, length)[starts],
            items.owners[starts],
            ones,
            ones,
        )

    @classmethod
    def of_subsequences(
        cls,
        items: RaggedArray,
        idf: np.ndarray,
        min_words: np.ndarray,
        span: np.ndarray,
    ) -> NgramFilter:
        """Build a filter that matches every ``span``-word window containing ``min_words`` of an item's words.

        If any ``n`` of the item's words are skipped, ``min_words - n`` of the rest must still be present. Skipping
        those with the lowest ``idf`` therefore saves most of the work without introducing false negatives.
        """
        needed = np.minimum(min_words, min_words // 4 + 2)
        idf_order = np.lexsort((idf, items.owners))
        rare_indices = idf_order[items.places >= (min_words - needed)[items.owners]]
        return cls(
            1, items.values[rare_indices], items.owners[rare_indices], needed, span
        )

    def search(self, texts: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word position) for each match that starts a window with enough matches."""
        postings = self._places(texts)
        pair_offsets = lengths_to_offsets(postings.lengths[self._own.values])[
            self._own.offsets[:-1]
        ]
        batch_bounds = [
            *np.unique(pair_offsets // _PAIRS_PER_BATCH, return_index=True)[1],
            len(pair_offsets),
        ]
        for batch_start, batch_end in zip(batch_bounds, batch_bounds[1:]):
            offsets = self._own.offsets[batch_start : batch_end + 1]
            matches = RaggedArray(
                self._own.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            ).expand(postings)
            item_indices = batch_start + matches.owners
            positions = np.sort(item_indices << 32 | matches.values) - (
                item_indices << 32
            )
            ends = np.arange(len(item_indices)) + self._needed[item_indices] - 1
            starts = np.flatnonzero(
                ends < matches.offsets[item_indices - batch_start + 1]
            )
            starts = starts[
                positions[ends[starts]] - positions[starts]
                < self._span[item_indices[starts]]
            ]
            text_indices = (
                np.searchsorted(texts.offsets, positions[starts], "right") - 1
            )
            yield from zip(
                text_indices.tolist(),
                item_indices[starts].tolist(),
                (positions[starts] - texts.offsets[text_indices]).tolist(),
            )

    def _places(self, texts: RaggedArray) -> RaggedArray:
        """Return each indexed n-gram's start positions in the concatenated words of all texts."""
        hashes = _hash_word_windows(texts.values, self._length)
        positions = np.flatnonzero(self._sieve[hashes >> 64 - _PREFILTER_BITS])
        ngram_ids = np.searchsorted(self._runs, hashes[positions])
        is_indexed = self._runs.take(ngram_ids, mode="clip") == hashes[positions]
        positions = positions[is_indexed]
        ngram_ids = ngram_ids[is_indexed]
        return RaggedArray(
            positions[np.argsort(ngram_ids)],
            lengths_to_offsets(np.bincount(ngram_ids, minlength=len(self._runs))),
        )


def _hash_word_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash of each ``length``-word window. Word order is ignored, which can only add candidates."""
    prefix_sums = np.cumulative_sum(words, include_initial=True)
    return prefix_sums[length:] - prefix_sums[:-length]
