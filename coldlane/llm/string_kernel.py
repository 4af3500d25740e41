"""The gap-weighted subsequence kernel (Lodhi et al., 2002), and an SVM on Nystroem landmarks.

Words are similar if they share short character subsequences, with a decay applied for each
skipped character. The kernel is normalized so that a word's similarity to itself is 1.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from coldlane.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
GAP_DECAY = 0.7

# Subsequences are identified by a hash of this many bits.
FEATURE_BITS = 21

_CHARACTERS_PER_BATCH = 1 << 12
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 31, size=max(SUBSEQUENCE_LENGTHS)) * 2 + 1
)


def _subsequence_offsets(length: int) -> Iterator[tuple[int, ...]]:
    """Yield each subsequence pattern that fits in `length`, as offsets from its first character."""
    for size in SUBSEQUENCE_LENGTHS:
        for tail in combinations(range(1, min(length, size + MAX_SKIPPED)), size - 1):
            yield 0, *tail


def _equal_length_features(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    char_hashes = code_points * np.uint32(0x9E3779B1)
    char_hashes ^= char_hashes >> np.uint32(15)
    terms = [char_hashes * np.uint32(multiplier) for multiplier in _HASH_MULTIPLIERS]
    columns, length = [], len(code_points)
    for pattern in _subsequence_offsets(length):
        hashes = sum(
            term[pos : length - pattern[-1] + pos] for term, pos in zip(terms, pattern)
        )
        num_skipped = np.uint32(pattern[-1] + 1 - len(pattern))
        columns.append(
            hashes >> np.uint32(32 - FEATURE_BITS) << np.uint32(4) | num_skipped
        )
    packed = np.ascontiguousarray(np.vstack(columns).T)
    packed.sort()
    features = packed >> np.uint32(4)
    is_first = np.ones(packed.shape, bool)
    is_first[:, 1:] = features[:, 1:] != features[:, :-1]
    decays = (GAP_DECAY ** np.arange(16, dtype=np.float32))[
        packed.ravel() & np.uint32(15)
    ]
    values = np.bincount(np.cumsum(is_first) - 1, decays)
    sizes = np.count_nonzero(is_first, axis=1)
    offsets = lengths_to_offsets(sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, offsets[:-1])), sizes)
    return features[is_first], values, offsets


def _features(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield L2-normalized sparse feature vectors for batches of equal-length words.

    Each batch is a tuple of word indices, feature ids, values and offsets. Words are padded with
    a space at each end so that subsequences capture word boundaries.
    """
    encoded = "".join(f" {word} " for word in words).encode("utf-32-le")
    code_points = np.frombuffer(encoded, "<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = lengths_to_offsets(lengths)
    by_length = np.argsort(lengths, kind="stable")
    for bucket in np.split(by_length, run_offsets(lengths[by_length])[1:])[:-1]:
        length = lengths[bucket[0]]
        for word_indices in np.array_split(
            bucket, len(bucket) * length // _CHARACTERS_PER_BATCH + 1
        ):
            if len(word_indices) and length >= min(SUBSEQUENCE_LENGTHS):
                positions = np.arange(length)[:, None] + starts[word_indices]
                yield word_indices, *_equal_length_features(code_points[positions])


class Landmarks:
    """Landmark words that form the basis of a Nystroem kernel approximation."""

    def __init__(self, words: Sequence[str]):
        batches = [
            (np.repeat(word_indices, np.diff(offsets)), features, values)
            for word_indices, features, values, offsets in _features(words)
        ]
        landmark_ids, features, values = map(np.concatenate, zip(*batches))
        order = np.argsort(features, kind="stable")
        self._owners = landmark_ids[order]
        self._features = features[order]
        self._values = values[order]
        self._offsets = lengths_to_offsets(
            np.bincount(features, minlength=1 << FEATURE_BITS)
        )
        self._count = len(words)
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words))
        above_tolerance = eigenvalues > 1e-6
        self._whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        result = np.zeros((len(words), self._count))
        for word_indices, features, values, offsets in _features(words):
            starts = self._offsets[features]
            match_counts = self._offsets[features + 1] - starts
            matches = concat_ranges(starts, match_counts)
            rows = np.repeat(
                np.repeat(np.arange(len(word_indices)), np.diff(offsets)), match_counts
            )
            products = np.repeat(values, match_counts) * self._values[matches]
            flat_indices = rows * self._count + self._owners[matches]
            sums = np.bincount(flat_indices, products, len(word_indices) * self._count)
            result[word_indices] = sums.reshape(len(word_indices), -1)
        return result

    def embed(self, words: Sequence[str]) -> np.ndarray:
        """Return embeddings whose dot products approximate the kernel."""
        return self.kernel(words) @ self._whitening

    def machine(self, weights: np.ndarray, bias: float) -> "KernelMachine":
        """Build the decision function `embed(words) @ weights + bias`.

        The cost of scoring a word does not depend on the number of landmarks.
        """
        contributions = (self._whitening @ weights)[self._owners] * self._values
        starts = run_offsets(self._features)[:-1]
        return KernelMachine(
            self._features[starts], np.add.reduceat(contributions, starts), bias
        )


class KernelMachine(NamedTuple):
    """A weighted sum of landmark kernels in primal form, with one weight per subsequence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision value of each word."""
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        result = np.full(len(words), self.bias)
        for word_indices, features, values, offsets in _features(words):
            result[word_indices] += np.add.reduceat(
                dense_weights[features] * values, offsets[:-1]
            )
        return result


def fit_svm(
    samples: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by damped Newton steps; return (weights, bias)."""
    samples = np.column_stack([samples, np.ones(len(samples))]) * labels[:, None]
    ridge = np.append(np.ones(samples.shape[1] - 1), 1e-3)

    def loss(weights: np.ndarray) -> float:
        return ridge @ weights**2 + costs @ np.maximum(1 - samples @ weights, 0) ** 2

    weights = np.zeros(samples.shape[1])
    while True:
        is_active = samples @ weights < 1
        scaled = samples[is_active] * np.sqrt(costs[is_active, None])
        target = np.linalg.solve(
            np.diag(ridge) + scaled.T @ scaled, costs[is_active] @ samples[is_active]
        )
        best_weights = min(
            (weights + (target - weights) / 2**i for i in range(8)), key=loss
        )
        if loss(best_weights) > loss(weights) * (1 - 1e-4):
            return weights[:-1], weights[-1]
        weights = best_weights
