"""Test Re-Pair compression and the token store with lossless round trips."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from coldlane.llm.corpus import read_documents
from coldlane.llm.grammar import MAX_TOKENS, compress, expand
from coldlane.llm.queries import token_store_round_trip
from coldlane.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.compare import assert_same_rows, tuples
from tests.llm.corpora import create_documents_df, sort_in_corpus_order, generate_text

PHRASES = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 50256]), max_size=5), st.integers(1, 12)
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(PHRASES, max_size=12), st.integers(0, 200), st.integers(0, 200))
def test_compression_round_trips_any_sequence_and_range(phrases, start, stop):
    ids = np.array(
        [token for phrase, repetitions in phrases for token in phrase * repetitions],
        np.int32,
    )
    grammar = compress(ids)
    assert expand(grammar).tolist() == ids.tolist()
    assert expand(grammar, start, stop).tolist() == ids[start:stop].tolist()


def test_replaces_more_frequent_of_two_overlapping_pairs():
    ids = [
        *[1, 2, 3] * 4,
        *(token for separator in range(10, 16) for token in (2, 3, separator)),
    ]
    grammar = compress(np.array(ids))
    assert grammar.terminals[[grammar.left[0], grammar.right[0]]].tolist() == [2, 3]


def test_repetitive_input_compresses_to_few_symbols():
    passage = np.random.default_rng(0).integers(50_000, size=1000)
    assert len(compress(np.tile(passage, 64)).symbols) < 30
    run_grammar = compress(np.zeros(100_000, np.int32))
    assert len(run_grammar.symbols) + len(run_grammar.left) < 40


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sort_in_corpus_order(read_documents(spark, corpus_dir)):
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(token_store_round_trip(spark, corpus_dir), expected)


def test_duplicate_rows_are_stored_in_order_without_skew(
    spark, tmp_path, planned_as_large
):
    doc_ids = [*range(20), *[7] * 300]
    store_path = str(tmp_path / "store")
    write_token_store(
        create_documents_df(spark, [(doc_id, "a") for doc_id in doc_ids]), store_path
    )
    stored_rows = tuples(read_token_store(spark, store_path), "start", "doc_id")
    assert stored_rows == [
        (2 * index, doc_id) for index, doc_id in enumerate(sorted(doc_ids))
    ]
    shards_df = spark.read.parquet(f"{store_path}/shards")
    assert shards_df.agg(F.max(F.size("doc_ids"))).first()[0] < len(doc_ids) / 2


def test_reads_multi_partition_store_without_shuffle(
    spark, tmp_path, planned_as_large, capsys
):
    store_path = str(tmp_path / "store")
    write_token_store(
        create_documents_df(spark, [(n, "a b") for n in range(100)]),
        store_path,
        shard_tokens=7,
    )
    assert spark.read.parquet(f"{store_path}/index").count() == 8
    range_df = read_token_range(spark, store_path, 31, 200)
    expected = np.array([64, 275, 0] * 100, "<u4")[31:200]
    assert b"".join(ids for _, ids in tuples(range_df)) == expected.tobytes()
    range_df.explain()
    read_token_store(spark, store_path).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_reads_ranges_across_shards_and_within_oversized_document(spark, tmp_path):
    texts = [
        *(generate_text(seed, 40) for seed in range(30)),
        " a" * (MAX_TOKENS + 10),
        "end",
    ]
    documents_df = create_documents_df(spark, list(enumerate(texts)))
    store_path = str(tmp_path / "store")
    write_token_store(documents_df, store_path, shard_tokens=300)
    stream = b"".join(
        ids for _, ids in tuples(read_token_store(spark, store_path), "start", "ids")
    )
    total_tokens = len(stream) // 4
    assert stream.count(np.uint32(257).tobytes()) >= MAX_TOKENS + 10
    for start, stop in [
        (0, 1),
        (250, 1500),
        (total_tokens - 40, total_tokens + 5),
        (7, 7),
        (total_tokens, total_tokens + 1),
    ]:
        chunks = tuples(read_token_range(spark, store_path, start, stop))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(documents_df, store_path)
