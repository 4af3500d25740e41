"""A string-kernel SVM that classifies texts by detecting toxic sentences.

A sentence is toxic if any of its words is, so its margin is the maximum margin over its words
(multiple-instance learning; Andrews et al., 2002). A labelled text has one or more sentences.
A clean text contains only clean sentences, and a toxic text contains at least one toxic sentence.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldlane.llm.arrays import (
    Words,
    block_slices,
    flatten,
    lengths_to_offsets,
    parent_indices,
    python_values,
    concat_ranges,
    sorted_distinct,
    split_words,
)
from coldlane.llm.string_kernel import KernelMachine, Landmarks, fit_svm

NUM_LANDMARKS = 768

# Longer words are split into sliding windows of this many characters, with 50% overlap.
_WINDOW = 24
_WORD_CACHE_SIZE = 500_000
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_SPELLED_OUT = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\w)")

# Log-likelihood ratio at which a word or stem is significantly associated with toxic texts.
# The probability of reaching it by chance is about exp(-_SUSPECT).
_SUSPECT = 10.0
_STEM_LENGTHS = (4, 5, 6, 7, _WINDOW)
_MINING_ROUNDS = 3
_CLEAN_WORDS_PER_ROUND = 1000
_OBFUSCATED_WORDS = 128
_SVM_COST = 2.0


def _windows(word: str) -> list[str]:
    step = _WINDOW // 2
    return [word[start : start + _WINDOW] for start in range(0, len(word) - step, step)]


def normalize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase, letters-only words, rejoining `s p a c e d` words."""
    has_spaced_letters = pc.match_substring_regex(texts, r"(^|\s)\S \S \S \S")
    rejoined = [
        _SPELLED_OUT.sub(lambda match: match[0].replace(" ", ""), text)
        for text in python_values(texts.filter(has_spaced_letters))
    ]
    texts = pc.replace_with_mask(
        texts, has_spaced_letters, pa.array(rejoined, texts.type)
    )
    tokens = split_words(*flatten(texts))
    lowercased = pc.utf8_lower(tokens.spellings.cast(pa.string()))
    normalized = pc.replace_substring_regex(lowercased, r"[^\pL]+", "")
    is_long = pc.utf8_length(normalized).to_numpy() > _WINDOW
    windows = [*map(_windows, python_values(normalized.filter(is_long)))]
    window_counts = np.ones(len(normalized), np.int64)
    window_counts[is_long] = [*map(len, windows)]
    encoded = pc.replace_with_mask(
        normalized.take(parent_indices(lengths_to_offsets(window_counts))),
        pa.array(np.repeat(is_long, window_counts)),
        pa.array(
            [window for word_windows in windows for window in word_windows], pa.string()
        ),
    ).dictionary_encode()
    sizes = window_counts[tokens.ids]
    ids = encoded.indices.to_numpy()[
        concat_ranges(lengths_to_offsets(window_counts)[tokens.ids], sizes)
    ]
    return Words(ids, lengths_to_offsets(sizes)[tokens.offsets], encoded.dictionary)


def _segment_max(
    values: np.ndarray, offsets: np.ndarray, lower_bound: float
) -> np.ndarray:
    """Return the maximum of each segment, clamped to at least `lower_bound`."""
    maxima = np.maximum.reduceat(np.append(values, lower_bound), offsets[:-1])
    return np.where(np.diff(offsets) > 0, np.maximum(maxima, lower_bound), lower_bound)


def _text_features(
    margins: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute per-text features: maximum margin, log total toxicity, log length and intercept."""
    max_margins = _segment_max(
        np.minimum(margins, 1).astype(np.float32)[ids], offsets, -1.0
    )
    positions = np.flatnonzero((margins > -0.5)[ids])
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    total_toxicity = np.bincount(
        text_ids, np.minimum(margins[ids[positions]] + 0.5, 1), len(max_margins)
    )
    log_length = np.log1p(np.diff(offsets)) / 4
    return np.column_stack(
        [max_margins, np.log1p(total_toxicity), log_length, np.ones(len(max_margins))]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression coefficients that map text features to a probability."""
    ridge = np.diag([0.1, 0.1, 1.0, 0.1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        hessian = ridge + (features.T * weights * probs * (1 - probs)) @ features
        gradient = ridge @ coefficients + features.T @ (weights * (probs - is_toxic))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (`machine`) and coefficients (`slopes`) from text features to log odds."""

    machine: KernelMachine | None = None
    slopes: np.ndarray | None = None


class Scorer:
    """Applies a model within a task, caching word margins to avoid repeated kernel evaluation."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._words = pa.array([], pa.string())
        self._margins = np.zeros(0)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        scores = np.zeros(len(texts))
        if self._model.machine:
            for block in block_slices(pc.binary_length(texts).to_numpy()):
                words = normalize_words(texts[block])
                features = _text_features(
                    self._word_margins(words.spellings), words.ids, words.offsets
                )
                log_odds = (features * self._model.slopes).sum(axis=1)
                scores[block] = np.where(
                    np.diff(words.offsets) > 0, _sigmoid(log_odds), 0
                )
        return scores

    def _word_margins(self, words: pa.Array) -> np.ndarray:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_margins = self._model.machine.margins(
            python_values(encoded.dictionary[num_cached:])
        )
        margins = np.append(self._margins, new_margins)
        self._words = encoded.dictionary[:_WORD_CACHE_SIZE]
        self._margins = margins[:_WORD_CACHE_SIZE]
        return margins[encoded.indices[num_cached:].to_numpy()]


class _TrainingExamples:
    """Labelled sentences, excluding texts that mostly duplicate earlier texts of the same class."""

    def __init__(self, labelled_texts: Iterable[tuple[str, bool]]):
        seen = set()
        labels = []
        sentence_counts = []
        sentences = []
        for text, is_toxic in labelled_texts:
            text_sentences = [
                sentence for sentence in _SENTENCE_END.split(text) if sentence.strip()
            ]
            unseen_chars = sum(
                len(sentence)
                for sentence in text_sentences
                if (sentence, is_toxic) not in seen
            )
            if 2 * unseen_chars > sum(map(len, text_sentences)):
                seen.update((sentence, is_toxic) for sentence in text_sentences)
                labels.append(is_toxic)
                sentence_counts.append(len(text_sentences))
                sentences += text_sentences
        self.text_is_toxic = np.array(labels, bool)
        self.ids, self.sentence_offsets, self.spellings = self._words(sentences)
        self.text_offsets = self.sentence_offsets[lengths_to_offsets(sentence_counts)]
        self.in_toxic_text = np.repeat(self.text_is_toxic, np.diff(self.text_offsets))

    @staticmethod
    def _words(sentences: Sequence[str]) -> Words:
        texts = pa.array(["", *sentences], pa.string())
        blocks = block_slices(pc.binary_length(texts).to_numpy())
        chunks = [normalize_words(texts[block]) for block in blocks]
        encoded = [
            pa.DictionaryArray.from_arrays(chunk.ids, chunk.spellings)
            for chunk in chunks
        ]
        words = pa.chunked_array(encoded).combine_chunks()
        word_counts = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])[1:]
        return Words(
            words.indices.to_numpy(), lengths_to_offsets(word_counts), words.dictionary
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each word at the positions selected by `mask`."""
        return np.bincount(self.ids[mask], minlength=len(self.spellings))

    def suspicion(self) -> np.ndarray:
        """Return a log-likelihood ratio for the association of each word or its stem with toxicity."""
        pairs = sorted_distinct(
            parent_indices(self.text_offsets).astype(np.int64) << 32 | self.ids
        )
        text_ids = pairs >> 32
        word_ids = pairs & (2**32 - 1)
        base_rate = self.text_is_toxic[text_ids].mean()
        llr_by_length = []
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                self.spellings, 0, length
            ).dictionary_encode()
            stems = stems.indices.to_numpy()
            pairs = sorted_distinct(text_ids << 32 | stems[word_ids])
            total_counts = np.bincount(pairs & (2**32 - 1))
            toxic_counts = np.bincount(
                pairs & (2**32 - 1), self.text_is_toxic[pairs >> 32]
            )
            toxic_rate = np.clip(toxic_counts / total_counts, 1e-9, 1 - 1e-9)
            llr = toxic_counts * np.log(toxic_rate / base_rate)
            llr += (total_counts - toxic_counts) * np.log(
                (1 - toxic_rate) / (1 - base_rate)
            )
            llr_by_length.append(
                np.where(toxic_rate > (1 + base_rate) / 2, llr, 0)[stems]
            )
        return np.where(llr_by_length[-1] > 0, np.max(llr_by_length, axis=0), 0)

    def witnesses(self) -> np.ndarray:
        """Count how often each word is the witness (highest-scoring word) of a toxic sentence.

        A sentence in a toxic text is toxic if a word's `suspicion` score meets the threshold. The
        threshold is halved for the text's highest-scoring sentence. A text with no qualifying word
        is treated as mislabelled.
        """
        scores = self.suspicion().astype(np.float32)[self.ids]

        def is_segment_max(offsets: np.ndarray) -> np.ndarray:
            return scores == np.repeat(
                _segment_max(scores, offsets, -np.inf), np.diff(offsets)
            )

        threshold = min(_SUSPECT, scores.max())
        is_toxic = scores >= np.where(
            is_segment_max(self.text_offsets), threshold / 2, threshold
        )
        return self.count(
            self.in_toxic_text & is_toxic & is_segment_max(self.sentence_offsets)
        )


def _obfuscate_word(word: str) -> list[str]:
    """Return one variant of the word for each interior position, with `*` inserted there."""
    return [f"{word[:pos]}*{word[pos:]}" for pos in range(1, len(word))]


def _top_k_indices(scores: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    indices = np.flatnonzero(is_eligible)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def fit_model(
    labelled_texts: Iterable[tuple[str, bool]],
    clean_weight: float = 1.0,
    landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Fit a model on (text, is_toxic) pairs, weighting clean texts by `clean_weight` in calibration.

    The SVM is trained with hard negative mining. Positives are the witnesses of toxic sentences,
    augmented with obfuscated variants. Negatives are the words from clean sentences that have
    scored highest so far. Landmarks are drawn from both classes. If either class is missing, the
    model scores every text 0.
    """
    examples = _TrainingExamples(labelled_texts)
    is_toxic = examples.text_is_toxic
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    words = examples.spellings.to_numpy(zero_copy_only=False)
    is_word = words != ""
    clean_counts = examples.count(~examples.in_toxic_text) * is_word
    witness_counts = examples.witnesses() * is_word
    if not (witness_counts.any() and clean_counts.any()):
        return ToxicityModel()
    positive_ids = _top_k_indices(witness_counts, witness_counts > 0, 4 * landmarks)
    positives = {
        words[word_id]: np.sqrt(witness_counts[word_id]) for word_id in positive_ids
    }
    for word in words[positive_ids[:_OBFUSCATED_WORDS]]:
        positives |= dict.fromkeys(_obfuscate_word(word), positives[word] / len(word))
    max_margins = np.full(len(words), -np.inf)
    is_negative = np.zeros(len(words), bool)
    margins = clean_counts
    for _ in range(1 + _MINING_ROUNDS):
        is_negative[
            _top_k_indices(
                margins, (clean_counts > 0) & ~is_negative, _CLEAN_WORDS_PER_ROUND
            )
        ] = True
        landmark_ids = positive_ids[: landmarks // 2]
        landmark_ids = np.union1d(
            landmark_ids,
            _top_k_indices(max_margins, is_negative, landmarks - len(landmark_ids)),
        )
        basis = Landmarks(words[landmark_ids])
        embeddings = basis.embed([*positives, *words[is_negative]])
        labels = np.where(np.arange(len(embeddings)) < len(positives), 1.0, -1.0)
        costs = _SVM_COST * np.append(
            [*positives.values()], np.sqrt(clean_counts[is_negative])
        )
        svm = basis.machine(*fit_svm(embeddings, labels, costs))
        margins = svm.margins(words)
        max_margins = np.maximum(max_margins, margins)
    features = _text_features(margins, examples.ids, examples.text_offsets)
    return ToxicityModel(
        svm, _calibrate(features, is_toxic, np.where(is_toxic, 1.0, clean_weight))
    )
