"""Test BPE encoding and decoding against the tokenizers library."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldlane.llm import vocabulary
from coldlane.llm.bpe import PairMerger, decode_ids
from coldlane.llm.corpus import read_documents
from coldlane.llm.queries import bpe_round_trip
from tests.compare import assert_same_rows, tuples
from tests.llm.corpora import generate_text

TEXT_FRAGMENTS = [
    *" \n\t 　\u0085\x1c'sa1é<",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "aaaa",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def encoders():
    vocab = vocabulary.load_vocabulary()
    return (
        vocabulary.TextEncoder(vocab, PairMerger(vocab)),
        vocabulary.document_encoder(None, 7)(),
    )


def split(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_both_encoders_match_reference_tokenizer(encoders, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    text_encoder, document_encoder = encoders
    assert split(*text_encoder(pa.array(texts))) == expected
    assert split(*document_encoder(pa.array(texts))) == [[*ids, 7] for ids in expected]


def test_word_cache_eviction_does_not_change_ids(encoders, tokenizer, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 50)
    for text in (generate_text(seed, 300) for seed in (1, 2, 1)):
        assert split(*encoders[0](pa.array([text]))) == [tokenizer.encode(text).ids]


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    expected = []
    for doc_id, text in tuples(read_documents(spark, corpus_dir), "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(ids),
                "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
                "decoded_sha256": sha256(decoded.encode()).hexdigest(),
            }
        )
    assert_same_rows(bpe_round_trip(spark, corpus_dir), expected)


def test_decoding_handles_unknown_ids_and_incomplete_utf8(spark, tokenizer):
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    rows = [(1, None), (2, [64, None, -5, 10**6, 65]), (3, partial_char_ids)]
    decoded_df = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert tuples(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, "ab"),
        (3, tokenizer.decode(partial_char_ids)),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        vocabulary.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
