"""Byte-level BPE vocabulary loading and text encoding with a per-word cache."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Regex, Tokenizer, normalizers

from coldlane.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    python_values,
    run_offsets,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Each task caches token ids for the first N distinct words, which include all the common ones.
REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, (left, right, merged) merges in rank order, and pre-tokenizer rules."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]
    piece_pattern: str


def tokenizer_file(path: str | None = None) -> str:
    """Return `path`, falling back to the default tokenizer file in `TOKENIZER_DIR`."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@cache
def _pretokenizer_pattern() -> str:
    """Build the byte-level pre-tokenizer regex with explicit character ranges from `tokenizers`.

    Regex engines support different Unicode versions, so their built-in character classes differ.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))

    def expand_char_class(char_class: str) -> str:
        chars = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            all_chars
        )
        bounds = run_offsets(np.array([*map(ord, chars)]) - np.arange(len(chars)))
        return "".join(
            f"{chars[start]}-{chars[stop - 1]}"
            for start, stop in zip(bounds, bounds[1:])
        )

    letter, number, space = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _require_plain_byte_level(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a tokenizer file. Executors do not need access to the file."""
    path = tokenizer_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    _require_plain_byte_level(spec, path)
    # The file stores printable Latin-1 bytes as is and maps the rest to code points from U+0100.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = sorted(set(range(256)) - set(printable_bytes))
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    token_to_id = spec["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = {
        index: text.translate(byte_decoder).encode("latin-1")
        for text, index in token_to_id.items()
    }
    tokens |= {index: text.encode() for text, index in special_ids.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    return Vocabulary(
        [tokens.get(index, b"") for index in range(max(tokens) + 1)],
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        special_ids,
        _pretokenizer_pattern(),
    )


def _begins_word(vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of byte values guaranteed not to start whitespace or a special token."""
    ambiguous_bytes = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
    mask = np.ones(256, bool)
    mask[ambiguous_bytes + [text.encode()[0] for text in vocabulary.special_ids]] = (
        False
    )
    return mask


class TextEncoder:
    """Encodes texts as token ids, given a function that maps words to packed 32-bit ids.

    Texts are split into words before each space that is followed by a visible character, since no
    pre-token crosses that boundary. Results are cached so repeated words are not encoded again.
    """

    def __init__(
        self, vocabulary: Vocabulary, encode_words: Callable[[pa.Array], pa.Array]
    ):
        self._encode_words = encode_words
        self._begins_word = _begins_word(vocabulary)
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        data, offsets = flatten(texts)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        encoded = pa.concat_arrays(
            [self._ids, self._encode_words(words.dictionary[num_cached:])]
        )
        self._words, self._ids = (
            words.dictionary[:REMEMBERED_WORDS],
            encoded[:REMEMBERED_WORDS],
        )
        id_bytes, byte_offsets = flatten(encoded.take(words.indices[num_cached:]))
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )


class _LibraryWordEncoder:
    """Encodes words with the same output as the `tokenizers` library.

    Short, space-prefixed words (nearly all words) take a fast path through tiktoken. It is several
    times faster and gives the same result as long as each token's bytes merge back into that token.
    """

    def __init__(self, vocabulary: Vocabulary, tokenizer_json: str):
        special_ids = vocabulary.special_ids
        ranks = {token: index for index, token in enumerate(vocabulary.tokens)}
        for text in special_ids:
            del ranks[text.encode()]
        self._tiktoken = tiktoken.Encoding(
            "",
            pat_str=vocabulary.piece_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._token_bytes = np.array([*map(len, vocabulary.tokens)])
        self._begins_word = _begins_word(vocabulary)

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten(words)
        lengths = np.diff(offsets)
        fast_mask = (lengths > 1) & (lengths < 256)
        starts = offsets[:-1][fast_mask]
        fast_mask[fast_mask] = (data[starts] == 0x20) & self._begins_word[
            data[starts + 1]
        ]
        data, offsets = flatten(words.filter(fast_mask))
        ids = self._tiktoken.encode_to_numpy(
            data.tobytes().decode(), allowed_special="all"
        )
        fast_ids = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        fallback_ids = [
            np.int32(
                self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ).tobytes()
            for word in python_values(words.filter(~fast_mask))
        ]
        indices = (
            np.where(
                fast_mask, np.cumsum(fast_mask), len(fast_ids) + np.cumsum(~fast_mask)
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, pa.array(fallback_ids, pa.binary())]).take(
            indices
        )


def document_encoder(path: str | None, end_id: int) -> Callable[[], Callable]:
    """Return a factory for per-task encoders that emit each text's `tokenizers` ids and `end_id`."""
    vocabulary = load_vocabulary(path)
    tokenizer = Tokenizer.from_file(tokenizer_file(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    tokenizer_json = tokenizer.to_str()
    merged_ids = [index for _, _, index in vocabulary.merges]
    if (
        merged_ids != sorted(merged_ids)
        or len(merged_ids) != len(vocabulary.tokens) - len(vocabulary.special_ids) - 256
        or any(
            len(model.tokenize(model.id_to_token(index))) != 1 for index in merged_ids
        )
    ):
        raise ValueError(
            f"the ids of {tokenizer_file(path)} do not follow from its merges"
        )

    def create_encoder() -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        encoder = TextEncoder(
            vocabulary, _LibraryWordEncoder(vocabulary, tokenizer_json)
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = encoder(texts)
            return np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

        return encode

    return create_encoder
