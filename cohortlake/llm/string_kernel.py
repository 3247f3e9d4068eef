"""The gap-weighted subsequence kernel of Lodhi et al. (JMLR 2002), and an SVM using its Nystroem approximation."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Subsequences are three characters long so that their code points fit in one 64-bit integer.
_LENGTH = 3
_CODE_POINT_BITS = 21

# Number of subsequences processed per block.
_BLOCK_CELLS = 1 << 18


@dataclass(frozen=True)
class SubsequenceKernel:
    """String similarity kernel based on shared subsequences, each discounted by ``decay`` per skipped character.

    Strings are padded with a boundary marker at each end, and the kernel is normalized to 1 for identical strings.
    """

    decay: float = 0.7

    def features(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of (string indices, subsequence codes, weights), with one row per string."""
        strings = np.asarray(strings, object)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        for length in np.unique(lengths).tolist():
            positions = _position_combinations(length)
            weights = (
                self.decay ** (positions[-1] - positions[0] + 1 - _LENGTH)
            ).astype(np.float32)
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length_rows,
                len(same_length_rows) * len(weights) // _BLOCK_CELLS + 1,
            ):
                padded = " " + "  ".join(strings[rows]) + " "
                code_points = (
                    np.frombuffer(padded.encode("utf-32-le"), "<u4")
                    .reshape(-1, length)
                    .astype(np.int64)
                )
                codes = sum(
                    (code_points << _CODE_POINT_BITS * n)[:, indices]
                    for n, indices in enumerate(positions)
                )
                yield rows, codes, weights / np.sqrt(self._own_kernel(code_points))[
                    :, None
                ]

    def _own_kernel(self, code_points: np.ndarray) -> np.ndarray:
        """Compute K(s, s) for each string using the standard recurrence, expressed as matrix products."""
        positions = np.arange(code_points.shape[1])
        gap_weights = np.tril(
            self.decay ** np.maximum(positions[:, None] - positions - 1, 0), -1
        ).astype(np.float32)
        suffix_kernel = matches = (
            code_points[:, :, None] == code_points[:, None, :]
        ).astype(np.float32)
        for _ in range(_LENGTH - 1):
            suffix_kernel = matches * (gap_weights @ suffix_kernel @ gap_weights.T)
        return suffix_kernel.sum(axis=(1, 2))


class KernelSums:
    """Weighted kernel sums against fixed reference strings, stored as a lookup table keyed by subsequence.

    The kernel is an inner product, so a sum over any number of strings costs one lookup per subsequence.
    """

    def __init__(
        self, kernel: SubsequenceKernel, codes: np.ndarray, table: np.ndarray
    ) -> None:
        self._kernel = kernel
        self._codes = pd.Index(codes)
        self._table = table

    @classmethod
    def against(cls, kernel: SubsequenceKernel, strings: Sequence[str]) -> KernelSums:
        """Build one sum per reference string, equal to the kernel evaluated against that string."""
        blocks = list(kernel.features(strings))
        vocabulary = np.unique(
            np.concatenate([codes.ravel() for _, codes, _ in blocks])
        )
        # The last row stays zero and is used for out-of-vocabulary subsequences.
        table = np.zeros((len(vocabulary) + 1, len(strings)), np.float32)
        for rows, codes, weights in blocks:
            np.add.at(
                table, (np.searchsorted(vocabulary, codes), rows[:, None]), weights
            )
        return cls(kernel, vocabulary, table)

    def combined(self, coefficients: np.ndarray) -> KernelSums:
        """Return the linear combination of these sums, weighted by ``coefficients``, as a single sum."""
        return KernelSums(
            self._kernel,
            self._codes.to_numpy(),
            self._table @ coefficients.astype(np.float32)[:, None],
        )

    def __call__(self, strings: Sequence[str]) -> np.ndarray:
        """Evaluate the sums, returning one row per string."""
        num_sums = self._table.shape[1]
        sums = np.zeros((len(strings), num_sums), np.float32)
        for rows, codes, weights in self._kernel.features(strings):
            table_indices = self._codes.get_indexer(codes.ravel()).reshape(codes.shape)
            for chunk in np.array_split(
                np.arange(len(rows)), codes.size * num_sums // (8 * _BLOCK_CELLS) + 1
            ):
                sums[rows[chunk]] = (
                    weights[chunk, None, :] @ self._table[table_indices[chunk]]
                )[:, 0]
        return sums


@dataclass(frozen=True)
class KernelClassifier:
    """A trained binary string classifier."""

    sums: KernelSums | None = None
    bias: float = -1.0

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return decision values: about 1 or more for strings like the positive examples, else about -1 or less."""
        return self.bias + (
            self.sums(strings)[:, 0]
            if self.sums
            else np.zeros(len(strings), np.float32)
        )


class Nystroem:
    """Feature map whose inner products approximate the kernel, and match it exactly for the ``landmarks``."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]) -> None:
        self._to_landmarks = KernelSums.against(kernel, landmarks)
        eigvals, eigvecs = np.linalg.eigh(
            self._to_landmarks(landmarks).astype(np.float64)
        )
        self._whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

    def embed(self, strings: Sequence[str]) -> np.ndarray:
        """Return one feature vector per string."""
        return self._to_landmarks(strings) @ self._whitening

    def train(
        self, strings: Sequence[str], labels: np.ndarray, costs: np.ndarray
    ) -> KernelClassifier:
        """Train an SVM on examples with ``labels`` of 1 or -1 and per-example slack ``costs``.

        Minimizes the squared hinge loss by Newton's method (Keerthi and DeCoste, JMLR 2005). The bias is regularized
        toward -1, so a string unlike any training example is classified as negative.
        """
        features = np.hstack(
            [self.embed(strings), np.ones((len(strings), 1), np.float32)]
        )
        weights = np.zeros(features.shape[1], np.float32)

        def slack(weights: np.ndarray) -> np.ndarray:
            return np.maximum(1 - labels * (features @ weights - 1), 0)

        def loss(weights: np.ndarray) -> float:
            return weights @ weights + costs @ slack(weights) ** 2

        while True:
            support = slack(weights) > 0
            scaled = features[support].T * costs[support]
            newton_weights = np.linalg.solve(
                np.eye(len(weights)) + scaled @ features[support],
                scaled @ (labels[support] + 1),
            )
            next_weights = min(
                (
                    (weights + (newton_weights - weights) / 2**n).astype(np.float32)
                    for n in range(10)
                ),
                key=loss,
            )
            if loss(next_weights) >= loss(weights) * (1 - 1e-4):
                return KernelClassifier(
                    self._to_landmarks.combined(self._whitening @ weights[:-1]),
                    float(weights[-1] - 1),
                )
            weights = next_weights


@functools.cache
def _position_combinations(length: int) -> np.ndarray:
    """Return all ascending combinations of ``_LENGTH`` positions in a string of this length, one per column."""
    return np.array(list(itertools.combinations(range(length), _LENGTH))).T
