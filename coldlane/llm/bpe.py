"""Byte-pair encoding (BPE) and decoding. The encoder uses a priority queue of merge ranks."""

import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.llm.arrays import (
    to_binary_array,
    flatten,
    to_list_array,
    lengths_to_offsets,
    python_values,
)
from coldlane.llm.frames import (
    Batches,
    doc_id,
    limit_arrow_batch_size,
    map_texts,
    sanitized_text,
)
from coldlane.llm.vocabulary import (
    REMEMBERED_WORDS,
    TextEncoder,
    Vocabulary,
    load_vocabulary,
)

_DELETED = -1


class PairMerger:
    """Encodes words by merging the lowest-rank pair first, breaking ties left to right."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        token_to_id = {token: index for index, token in enumerate(vocabulary.tokens)}
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._pieces = re.compile(vocabulary.piece_pattern).findall
        self._special = {
            text: array("i", [index]).tobytes()
            for text, index in vocabulary.special_ids.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_at_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._piece_ids = lru_cache(REMEMBERED_WORDS)(
            lambda piece: array("i", self.merge(piece)).tobytes()
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        """Encode each word as a binary value of packed 32-bit token ids."""
        return pa.array(map(self._word_ids, python_values(words)), pa.binary())

    def _word_ids(self, word: bytes) -> bytes:
        return b"".join(
            self._special.get(part)
            or b"".join(map(self._piece_ids, self._pieces(part)))
            for part in self._split_at_special(word.decode())
        )

    def merge(self, piece: str) -> list[int]:
        """Return the token ids for a pre-tokenized piece of n bytes, in O(n log n) time."""
        merges, get_rank = self._merges, self._ranks.get
        # Doubly linked list. The extra last entry, also at index -1, is the sentinel for both ends.
        symbols = [*map(self._byte_ids.__getitem__, piece.encode()), _DELETED]
        prev_links = list(range(-1, len(symbols) - 1))
        next_links = list(range(1, len(symbols) + 1))
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                # Stale entry: an earlier merge consumed one of the two symbols.
                continue
            symbols[pos], symbols[right_pos] = merged, _DELETED
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(queue, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _DELETED]


def encode_texts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each row without a shuffle, returning `doc_id` and token `ids`.

    The ids match the tokenizers library with no special tokens added; a special token that appears
    in the text is encoded as its id. Null and empty texts produce no ids. Rows are encoded
    independently, so null or duplicate document ids and duplicate rows are preserved. Other
    columns are dropped.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def encode(batches: Batches) -> Batches:
        encoder = TextEncoder(vocabulary, PairMerger(vocabulary))
        for batch in batches:
            ids = to_list_array(*encoder(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = documents.select(doc_id(), sanitized_text())
    return map_texts(texts, encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's token ids, returning `doc_id`, `ids` and the decoded `text`.

    Special tokens are kept in the output. Null and unknown ids are skipped, a null array is
    treated as empty, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    tokens = load_vocabulary(tokenizer_path).tokens

    def decode(batches: Batches) -> Batches:
        token_bytes = pa.array([*tokens, b""], pa.large_binary())
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            data, bounds = flatten(
                token_bytes.take(np.minimum(ids.view(np.uint32), len(tokens)))
            )
            offsets = bounds[
                lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            ]
            yield batch.append_column("text", to_binary_array(data, offsets))

    limit_arrow_batch_size(encoded.sparkSession)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    normalized = encoded.select(doc_id(), ids)
    decoded = normalized.mapInArrow(decode, "doc_id long, ids array<int>, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
