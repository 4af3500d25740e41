"""Word shingling, bottom-k sketches and near-duplicate matching within a bounded set of texts."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from coldlane.llm.arrays import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    python_values,
    concat_ranges,
    row_ids,
    sorted_distinct,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent` percent. There are no false positives. The false negative rate is at most
    `miss_rate` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    min_percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-8

    @property
    def allowed_misses(self) -> int:
        """The maximum number of unshared values in the union sketch of a matching pair."""
        size = self.sketch_size
        p_hit = self.min_percent / 100
        pmf = (
            comb(size, n) * p_hit**n * (1 - p_hit) ** (size - n)
            for n in range(size + 1)
        )
        min_hits = sum(cdf <= self.miss_rate for cdf in accumulate(pmf))
        if not min_hits:
            raise ValueError(
                f"a sketch of {size} values is too small for {self.min_percent}%"
            )
        return size - min_hits


def _extract_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Locate the shingles of `width` words in each text.

    Returns the word ids padded with -1 after each text, the start position of each shingle, the
    per-text offsets into those positions, and the vocabulary.
    """
    words = split_words(*flatten(pc.ascii_lower(texts)))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    padded_ids = np.insert(words.ids, np.repeat(words.offsets[1:], width), -1)
    starts = concat_ranges(
        words.offsets[:-1] + width * np.arange(len(word_counts)), shingle_counts
    )
    return padded_ids, starts, lengths_to_offsets(shingle_counts), words.spellings


def sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> dict[str, pa.Array]:
    """Compute `n_shingles`, a `digest` and a bottom-k `sketch` of each text's shingle set."""
    width = similarity.shingle_words
    padded_ids, starts, offsets, vocabulary = _extract_shingles(texts, width)
    word_hashes = np.array(
        [*map(xxh3_64_intdigest, python_values(vocabulary)), 0], np.uint64
    )
    hashes = np.zeros(len(padded_ids) - width + 1, np.uint64)
    for shifted_hashes in sliding_window_view(word_hashes[padded_ids], len(hashes)):
        hashes += shifted_hashes
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    shingle_sets = [
        *map(sorted_distinct, np.split(hashes.view(np.int64)[starts], offsets[1:-1]))
    ]
    sketches = [values[: similarity.sketch_size] for values in shingle_sets]
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
        "sketch": to_list_array(
            np.concatenate(sketches), lengths_to_offsets([*map(len, sketches)])
        ),
    }


def _dense_ranks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense ranks of a list column's flattened values, and the list offsets."""
    ranks = np.unique(column.flatten().to_numpy(), return_inverse=True)[1]
    return ranks, lengths_to_offsets(column.value_lengths().to_numpy())


class _InvertedIndex:
    """Maps each indexed sketch value to its posting list of texts."""

    def __init__(self, indexed_values: pa.Array):
        values, offsets = _dense_ranks(indexed_values)
        self._values = np.split(values, offsets[1:-1])
        postings = parent_indices(offsets)[np.argsort(values)]
        self._members = np.split(postings, np.cumsum(np.bincount(values)))

    def overlaps(self, text_idx: int) -> np.ndarray:
        """Return a mask of the texts that share an indexed value with the given text."""
        mask = np.zeros(len(self._values), bool)
        mask[
            np.concatenate([self._members[value] for value in self._values[text_idx]])
        ] = True
        return mask


class _Sketches:
    """Bottom-k sketches stored as matrix rows, padded with a sentinel larger than any value."""

    def __init__(self, sketches: pa.Array, similarity: SimilarityConfig):
        values, offsets = _dense_ranks(sketches)
        self._size = similarity.sketch_size
        self._allowed_misses = similarity.allowed_misses
        self._filler = values.max() + 1
        self._lengths = np.diff(offsets)
        self._rows = np.full((len(sketches), self._size), self._filler, np.int32)
        self._rows[np.arange(self._size) < self._lengths[:, None]] = values

    def plausible(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates not ruled out by the union sketch's Jaccard estimate."""
        sketches = self._rows[candidates]
        merged = np.sort(
            np.hstack([sketches, np.broadcast_to(self._rows[text_idx], sketches.shape)])
        )
        is_shared = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != self._filler)
        rank_in_union = np.cumsum(~is_shared, axis=1, dtype=np.int16)
        hits = np.count_nonzero(is_shared & (rank_in_union < self._size), axis=1)
        union = np.minimum(
            self._lengths[text_idx] + self._lengths[candidates] - hits, self._size
        )
        return hits * self._size >= union * (self._size - self._allowed_misses)


class _ShingleSets:
    """Exact shingle sets, stored as bitsets over the shingles found in at least two texts."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        padded_ids, starts, offsets, _ = _extract_shingles(
            texts, similarity.shingle_words
        )
        ids = row_ids(sliding_window_view(padded_ids, similarity.shingle_words)[starts])
        pairs = sorted_distinct(parent_indices(offsets).astype(np.int64) << 32 | ids)
        rows, ids = pairs >> 32, pairs & (2**32 - 1)
        self._sizes = np.bincount(rows)
        self._min_percent = similarity.min_percent
        is_shared = np.bincount(ids) > 1
        rows = rows[is_shared[ids]]
        bits = (np.cumsum(is_shared) - 1)[ids[is_shared[ids]]]
        width = is_shared.sum() // 64 + 1
        packed = np.zeros(len(texts) * width, np.int64)
        np.add.at(packed, rows * width + (bits >> 6), 1 << (bits & 63))
        self._bits = packed.view(np.uint64).reshape(len(texts), width)

    def linked(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity meets the threshold."""
        intersection = np.bitwise_count(
            self._bits[candidates] & self._bits[text_idx]
        ).sum(1, dtype=np.int64)
        union = self._sizes[text_idx] + self._sizes[candidates] - intersection
        return 100 * intersection >= self._min_percent * union


def find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return spanning forest edges (`a`, `b`) connecting the `component`s of matching texts.

    At most one edge is emitted per component. Texts are compared across the two values of `side`,
    or with each other if only one side is present. Candidate pairs must share a `listed` value,
    and pairs that are already connected are skipped.
    """
    columns = {name: tile[name].combine_chunks() for name in tile.column_names}
    inverted_index = _InvertedIndex(columns["listed"])
    sketches = _Sketches(columns["sketch"], similarity)
    shingle_sets = None
    side = columns["side"].to_numpy(zero_copy_only=False)
    is_self_join = side.all() or not side.any()
    component_ids, labels = np.unique(
        columns["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    is_probe = np.ones_like(side) if is_self_join else side ^ (side.mean() > 0.5)
    is_eligible = np.ones_like(side) if is_self_join else ~is_probe
    for text_idx in np.flatnonzero(is_probe):
        is_eligible[text_idx] = False
        is_disconnected = roots[labels] != roots[labels[text_idx]]
        candidates = np.flatnonzero(
            is_eligible & is_disconnected & inverted_index.overlaps(text_idx)
        )
        if len(candidates) and len(
            candidates := candidates[sketches.plausible(text_idx, candidates)]
        ):
            shingle_sets = shingle_sets or _ShingleSets(columns["text"], similarity)
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[
                roots[
                    labels[
                        [
                            text_idx,
                            *candidates[shingle_sets.linked(text_idx, candidates)],
                        ]
                    ]
                ]
            ] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"a": component_ids[roots[non_roots]], "b": component_ids[non_roots]}
    )
