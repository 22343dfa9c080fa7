"""A word-level support vector machine with a gap-weighted subsequence kernel and Nyström landmarks.

The kernel measures the similarity of two words by their common subsequences, each down-weighted for every character
it skips (Lodhi et al., 2002). A word with inserted or deleted characters therefore remains similar to the original.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from callpulse.llm.arrays import changes, mix, concat_ranges

_WORDS_PER_BATCH = 1024
_GAP_BITS = np.uint64(8)


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format: word `rows[i]` has value `values[i]` for the subsequence with hash `keys[i]`."""

    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray


class SubsequenceKernel(NamedTuple):
    """A kernel over subsequences of the given `lengths` that skip at most `max_gaps` characters.

    The start and end markers of a word count as characters.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.75

    def _subsequences(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the subsequence hashes of equal-length words, with the gap count packed into the low bits."""
        width = code_points.shape[1]
        for length in self.lengths:
            index_tuples = [
                (first, *rest)
                for first in range(width)
                for rest in combinations(
                    range(first + 1, min(first + length + self.max_gaps, width)),
                    length - 1,
                )
            ]
            positions = np.array(index_tuples, int).reshape(-1, length)
            keys = sum(
                mix(code_points + np.uint64(i << 32))[:, positions[:, i]]
                for i in range(length)
            )
            yield keys << _GAP_BITS | (
                positions[:, -1] - positions[:, 0] + 1 - length
            ).astype(np.uint64)

    def features(self, words: Sequence[str]) -> Iterator[SparseFeatures]:
        """Yield batches of L2-normalized feature vectors whose inner products equal the kernel."""
        rows_by_length = defaultdict(list)
        for row, word in enumerate(words):
            rows_by_length[len(word)].append(row)
        for length, all_rows in rows_by_length.items():
            for batch_start in range(0, len(all_rows), _WORDS_PER_BATCH):
                rows = np.array(all_rows[batch_start : batch_start + _WORDS_PER_BATCH])
                code_points = np.frombuffer(
                    "".join(f"\2{words[row]}\3" for row in rows).encode("utf-32-le"),
                    np.uint32,
                )
                packed = np.sort(
                    np.hstack(
                        list(
                            self._subsequences(
                                code_points.astype(np.uint64).reshape(-1, length + 2)
                            )
                        )
                    )
                )
                keys = (packed >> _GAP_BITS).ravel()
                gaps = packed.astype(np.uint8).ravel()
                word_indices = np.repeat(np.arange(len(rows)), packed.shape[1])
                run_starts = np.flatnonzero(changes(keys, word_indices))
                values = np.add.reduceat(
                    (self.decay ** np.arange(self.max_gaps + 1))[gaps], run_starts
                )
                word_indices = word_indices[run_starts]
                yield SparseFeatures(
                    rows[word_indices],
                    keys[run_starts],
                    values
                    / np.sqrt(np.bincount(word_indices, values**2))[word_indices],
                )


class LandmarkIndex:
    """An inverted index from subsequences to landmarks, the reference words that all other words are compared to."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        rows, keys, values = map(np.concatenate, zip(*kernel.features(words)))
        order = np.argsort(keys, kind="stable")
        distinct_keys, self._firsts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self.kernel = kernel
        self.words = words
        self.keys = pd.Index(distinct_keys)
        self._rows = rows[order]
        self._values = values[order]

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        kernel_matrix = np.zeros(len(words) * len(self.words), np.float32)
        for rows, keys, values in self.kernel.features(words):
            key_indices = self.keys.get_indexer(keys)
            counts = self._counts[key_indices] * (key_indices >= 0)
            postings = concat_ranges(self._firsts[key_indices], counts)
            products = (np.repeat(values, counts) * self._values[postings]).astype(
                np.float32
            )
            np.add.at(
                kernel_matrix,
                np.repeat(rows * len(self.words), counts) + self._rows[postings],
                products,
            )
        return kernel_matrix.reshape(len(words), len(self.words))

    def whitening(self) -> np.ndarray:
        """Return the matrix that projects `similarities` to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(float)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the weight of each of `keys` in the given linear combination of the landmark vectors."""
        return np.add.reduceat(self._values * coefficients[self._rows], self._firsts)


class WordSVM(NamedTuple):
    """A fitted SVM. Weights are stored per subsequence, so scoring time does not depend on the number of landmarks."""

    kernel: SubsequenceKernel
    keys: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision value of each word: about 1 for a positive and at most about -1 for a negative."""
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights, 0.0)
        for rows, keys, values in self.kernel.features(words):
            np.add.at(margins, rows, values * weights[self.keys.get_indexer(keys)])
        return margins


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM by Newton steps on the support vectors (Chapelle, 2007) and return its weights, bias last."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    is_support = np.ones(len(features), bool)
    for _ in range(30):
        support = features[is_support]
        weights = np.linalg.solve(
            support.T @ support + np.eye(features.shape[1]) / (2 * cost),
            labels[is_support] @ support,
        )
        is_support, was_support = (
            labels * (features @ weights.astype(np.float32)) < 1,
            is_support,
        )
        if (is_support == was_support).all():
            break
    return weights


def fit_word_svm(
    landmarks: LandmarkIndex,
    positives: Sequence[str],
    negatives: Sequence[str],
    cost: float,
) -> WordSVM:
    """Fit an SVM that separates positive from negative words in the feature space spanned by the landmarks."""
    whitening = landmarks.whitening()
    labels = np.repeat(np.float32([1, -1]), [len(positives), len(negatives)])
    weights = _fit_squared_hinge(
        landmarks.similarities([*positives, *negatives]) @ whitening, labels, cost
    )
    return WordSVM(
        landmarks.kernel,
        landmarks.keys,
        landmarks.combine(whitening @ weights[:-1]),
        weights[-1],
    )
