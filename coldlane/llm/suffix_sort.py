"""Suffix array construction by mergesort, using hashes to compare suffixes in logarithmic time."""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from coldlane.llm.arrays import lengths_to_offsets

# A prime whose square fits into 62 bits.
MODULUS = 2**31 - 1


class _HashedSuffixes:
    """The strings `data[start:start + length]`, compared using polynomial prefix hashes."""

    def __init__(self, data, starts, lengths, base: int, modulus: int):
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            powers = np.append(
                powers, powers * pow(base, len(powers), modulus) % modulus
            )
        self._prefixes = (
            lengths_to_offsets(data * powers[: len(data)] % modulus) % modulus
        )
        self._powers, self._modulus = powers, modulus
        self._starts, self._lengths = starts, lengths
        self._longest = int(lengths.max(initial=0))
        self._data = np.append(data, np.zeros(self._longest + 1, np.uint8))

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's longest common prefix (LCP) length, by binary search on hashes."""
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left_start = self._starts[left]
        right_start = self._starts[right]
        prefix_hashes = self._prefixes
        left_prefix = prefix_hashes[left_start]
        right_prefix = prefix_hashes[right_start]
        left_scale = self._powers[right_start]
        right_scale = self._powers[left_start]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self._longest.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            hash_diff = (
                prefix_hashes[left_start + candidate_lcp] - left_prefix
            ) * left_scale
            hash_diff -= (
                prefix_hashes[right_start + candidate_lcp] - right_prefix
            ) * right_scale
            lcp = np.where(hash_diff % self._modulus == 0, candidate_lcp, lcp)
        return lcp

    def true_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's exact LCP length, by comparing byte by byte."""
        windows = sliding_window_view(self._data, self._longest + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return mismatches.argmax(axis=1)

    def compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare each pair: negative if `left` sorts first, zero if equal, otherwise positive."""

        def get_next_byte(suffix: np.ndarray) -> np.ndarray:
            byte = self._data[self._starts[suffix] + lcp].astype(np.int16)
            return np.where(lcp < self._lengths[suffix], byte, -1)

        return get_next_byte(left) - get_next_byte(right)


def _mergesort(suffixes: _HashedSuffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Return the sort order within each group, using a bottom-up mergesort on all groups at once.

    Each suffix's merged position is found by binary search in the opposite run.
    """
    sizes = np.diff(group_offsets)
    group_start = np.repeat(group_offsets[:-1], sizes)
    group_stop = np.repeat(group_offsets[1:], sizes)
    order = np.arange(group_offsets[-1])
    positions = np.arange(group_offsets[-1])
    width = 1
    while len(
        positions := positions[group_stop[positions] - group_start[positions] > width]
    ):
        start = positions - (positions - group_start[positions]) % (2 * width)
        middle = np.minimum(start + width, group_stop[positions])
        stop = np.minimum(middle + width, group_stop[positions])
        in_right_run = positions >= middle
        low = np.where(in_right_run, start, middle)
        high = np.where(in_right_run, middle, stop)
        suffix_ids = order[positions]
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            pair = order[probe], suffix_ids[active]
            # Break ties in favour of the left run to keep the sort stable.
            precedes = (
                suffixes.compare(*pair, suffixes.hashed_extension(*pair))
                < in_right_run[active]
            )
            low[active[precedes]] = probe[precedes] + 1
            high[active[~precedes]] = probe[~precedes]
        order[positions + low - middle] = suffix_ids
        width *= 2
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of `data[start:start + length]` within each group.

    `group_offsets` index into `starts`. The LCP of a group's first suffix is -1. The result is
    exact: adjacent suffixes are verified byte by byte, and the sort is retried with a different
    base after a hash collision.
    """
    has_predecessor = np.ones(len(starts), bool)
    has_predecessor[group_offsets[:-1]] = False
    positions = np.flatnonzero(has_predecessor)
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _HashedSuffixes(data, starts, lengths, base, modulus)
        order = _mergesort(suffixes, group_offsets)
        adjacent_pairs = order[positions - 1], order[positions]
        hashed_lcp = suffixes.hashed_extension(*adjacent_pairs)
        if (
            np.bincount(order, minlength=len(order)).all()
            and np.array_equal(hashed_lcp, suffixes.true_extension(*adjacent_pairs))
            and (suffixes.compare(*adjacent_pairs, hashed_lcp) <= 0).all()
        ):
            lcp = np.full(len(order), -1)
            lcp[positions] = hashed_lcp
            return order, lcp
