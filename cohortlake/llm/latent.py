"""Latent semantic indexing of passages: TF-IDF over hashed words, and a randomised SVD that runs on Spark."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlake.llm.runtime import sum_over_rows, iter_text_slices
from cohortlake.llm.words import RaggedArray, lengths_to_offsets, mix64, hash_text_words

# Feature hashing caps the number of terms, which bounds all per-term data that is collected or broadcast.
TERM_BITS = 18
NUM_TERMS = 1 << TERM_BITS

SPARSE_ROWS_SCHEMA = "columns array<int>, weights array<float>"


class SparseRows(NamedTuple):
    """A sparse matrix in CSR form: ``columns`` holds each row's column indices and ``weights`` their values."""

    columns: RaggedArray
    weights: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> SparseRows:
        """Build a matrix from a record batch matching ``SPARSE_ROWS_SCHEMA``."""
        offsets = lengths_to_offsets(batch["columns"].value_lengths().to_numpy())
        return cls(
            RaggedArray(batch["columns"].flatten().to_numpy(), offsets),
            batch["weights"].flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.RecordBatch:
        """Convert the matrix to a record batch matching ``SPARSE_ROWS_SCHEMA``."""
        offsets = self.columns.offsets.astype(np.int32)
        arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.columns.values, self.weights)
        ]
        return pa.record_batch(arrays, ["columns", "weights"])

    def renumbered(self, column_mapping: np.ndarray) -> SparseRows:
        """Remap each column ``c`` to ``column_mapping[c]``, dropping columns that map to a negative index."""
        columns = column_mapping[self.columns.values]
        valid_idx = np.flatnonzero(columns >= 0)
        return SparseRows(
            RaggedArray(
                columns[valid_idx], np.searchsorted(valid_idx, self.columns.offsets)
            ),
            self.weights[valid_idx],
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, processing rows with the same number of entries in small batches."""
        lengths = self.columns.lengths
        product = np.zeros((len(lengths), dense.shape[1]), np.float32)
        for length in np.unique(lengths[lengths > 0]).tolist():
            row_idx, batch_size = np.flatnonzero(lengths == length), 1024 // length + 1
            entry_idx = self.columns.offsets[row_idx, None] + np.arange(length)
            weights = self.weights[entry_idx][:, None, :]
            columns = self.columns.values[entry_idx]
            for batch_slice in (
                slice(start, start + batch_size)
                for start in range(0, len(row_idx), batch_size)
            ):
                product[row_idx[batch_slice]] = (
                    weights[batch_slice] @ dense.take(columns[batch_slice], axis=0)
                )[:, 0]
        return product

    def transposed(self, width: int) -> SparseRows:
        """Return the transpose of this matrix, where ``width`` is the original number of columns."""
        sort_order = np.argsort(self.columns.values, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns.values, minlength=width))
        return SparseRows(
            RaggedArray(self.columns.owners[sort_order], offsets),
            self.weights[sort_order],
        )


class Passages(NamedTuple):
    """A batch of passages, each with its source ``text`` index, starting word offset, word count and term counts."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    counts: SparseRows


def split_passages(words: RaggedArray, passage_words: int) -> Passages:
    """Split texts into sliding windows of ``passage_words`` words with 50% overlap, covering every word."""
    stride = passage_words // 2
    num_strides = -(-words.lengths // stride)
    passages_per_text = np.where(num_strides > 1, num_strides - 1, num_strides)
    passages = RaggedArray(
        np.arange(passages_per_text.sum()), lengths_to_offsets(passages_per_text)
    )
    text_idx = passages.owners
    start = passages.places * stride
    length = np.minimum(words.lengths[text_idx] - start, 2 * stride)

    terms = np.append(
        (words.values >> 64 - TERM_BITS).astype(np.int32),
        np.zeros(2 * stride, np.int32),
    )
    windows = np.lib.stride_tricks.sliding_window_view(terms, 2 * stride)[
        words.offsets[text_idx] + start
    ]
    windows[np.arange(2 * stride) >= length[:, None]] = NUM_TERMS
    windows.sort(axis=1)
    is_run_start = np.ones(windows.shape, bool)
    np.not_equal(windows[:, 1:], windows[:, :-1], out=is_run_start[:, 1:])
    run_starts = np.flatnonzero(is_run_start)
    terms = windows.ravel()[run_starts]
    counts = np.diff(run_starts, append=windows.size).astype(np.float32)
    is_valid = terms < NUM_TERMS
    offsets = lengths_to_offsets(
        np.count_nonzero(is_run_start, axis=1) - (length < 2 * stride)
    )
    return Passages(
        text_idx,
        start,
        length,
        SparseRows(RaggedArray(terms[is_valid], offsets), counts[is_valid]),
    )


@dataclass(frozen=True)
class TfidfVectorizer:
    """Convert text passages to L2-normalised TF-IDF vectors."""

    passage_words: int
    inverse_frequencies: np.ndarray

    @classmethod
    def fit(cls, documents_df: DataFrame, passage_words: int) -> TfidfVectorizer:
        """Fit IDF weights from the number of passages in ``documents_df`` that contain each term."""

        def count_passage_frequencies(batch: pa.RecordBatch) -> np.ndarray:
            """Return the passage count per term, with the total number of passages as the last element."""
            frequencies = np.zeros(NUM_TERMS + 1)
            for texts in iter_text_slices(batch.column(0)):
                passages = split_passages(hash_text_words(texts), passage_words)
                frequencies += np.append(
                    np.bincount(passages.counts.columns.values, minlength=NUM_TERMS),
                    len(passages.text),
                )
            return frequencies

        counts = sum_over_rows(
            documents_df.select("text"), (NUM_TERMS + 1,), count_passage_frequencies
        )
        return cls(
            passage_words,
            np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32),
        )

    def vectors(self, passages: Passages) -> SparseRows:
        """Return one L2-normalised TF-IDF row per passage, using log-scaled term frequencies."""
        terms, counts = passages.counts
        weights = (1 + np.log(counts)) * self.inverse_frequencies[terms.values]
        norms = np.sqrt(np.add.reduceat(weights * weights, terms.offsets[:-1]))
        return SparseRows(terms, weights / np.repeat(norms, terms.lengths))


def randomized_svd(
    matrix_df: DataFrame, width: int, rank: int, oversampling: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors (Halko et al., SIAM Review 2011).

    ``matrix_df`` must match ``SPARSE_ROWS_SCHEMA``. The first pass builds a sketch from random linear combinations of
    the rows; the second computes the Gram matrix of the rows projected onto the sketch. Only these two small matrices
    are collected to the driver. Power iterations are deliberately omitted because they would suppress outlier
    passages, which must remain searchable.
    """
    probe_ids = np.arange(rank + oversampling, dtype=np.uint64)

    def compute_sketch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = SparseRows.from_arrow(batch)
        # Seed each row's random coefficients from its content so that task retries produce the same sum.
        random_bits = mix64(
            batch["seed"].to_numpy().view(np.uint64)[:, None] + probe_ids
        )
        return matrix.transposed(width).times(
            (random_bits >> 40).astype(np.float32) / (1 << 23) - 1
        )

    seeded_df = matrix_df.selectExpr("*", "xxhash64(columns, weights) as seed")
    basis = np.linalg.qr(
        sum_over_rows(seeded_df, (width, len(probe_ids)), compute_sketch)
    ).Q.astype(np.float32)
    broadcast_basis = matrix_df.sparkSession.sparkContext.broadcast(basis)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        projected = (
            SparseRows.from_arrow(batch).times(broadcast_basis.value).astype(np.float64)
        )
        return projected.T @ projected

    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_over_rows(matrix_df, (basis.shape[1],) * 2, compute_gram_matrix)
    )
    top_idx = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues.max(initial=0))[::-1][
        :rank
    ]
    return np.sqrt(eigenvalues[top_idx]), (basis @ eigenvectors[:, top_idx]).astype(
        np.float32
    )
