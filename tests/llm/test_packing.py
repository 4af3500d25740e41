"""Test that sequence packing places every token exactly once with little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldlane.llm.corpus import read_documents
from coldlane.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packs,
)
from coldlane.llm.queries import packed_pieces
from tests.compare import records, tuples
from tests.llm.corpora import create_documents_df


def get_validated_sequence_sizes(pieces: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that there are no overlaps or gaps."""
    sequence_sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_sizes[piece["sequence_id"]]
        sequence_sizes[piece["sequence_id"]] += piece["length"]
    assert sorted(sequence_sizes) == list(range(len(sequence_sizes)))
    return list(sequence_sizes.values())


def test_pieces_cover_each_document_and_fill_sequences(spark, corpus_dir, tokenizer):
    expected = Counter()
    for doc_id, text in tuples(read_documents(spark, corpus_dir), "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    pieces = records(packed_pieces(spark, corpus_dir))
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    sizes = get_validated_sequence_sizes(pieces)
    assert max(sizes, default=0) <= 2048
    assert len(sizes) <= 1.01 * sum(sizes) / 2048 + 2


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 32): rng.choice([1, 2, 7, 60]) for _ in range(rng.randint(1, 12))
    }
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 32:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    piece_counts = Counter()
    pack_size_counts = Counter()
    for pattern, count in plan_packs(histogram, 32):
        piece_counts.update(
            {length: num_pieces * count for length, num_pieces in pattern}
        )
        pack_size_counts[
            sum(length * num_pieces for length, num_pieces in pattern)
        ] += count
    assert (piece_counts, pack_size_counts) == (Counter(histogram), Counter(pack_sizes))


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9, 10**10) // length for length in range(1, 2049)
    }
    plan = plan_packs(histogram, 2048)
    assert len(plan) <= 3 * 2048
    total_tokens = sum(length * count for length, count in histogram.items())
    assert total_tokens > 0.99 * 2048 * sum(count for _, count in plan)


def test_packs_equal_length_pieces_tightly_and_deterministically(spark):
    pieces_df = (
        spark.range(5000)
        .withColumn("length", F.lit(3))
        .withColumn("rank", F.lit("own"))
    )
    packed_df = pack_pieces(pieces_df, 30)
    assert get_validated_sequence_sizes(records(packed_df)) == [30] * 500
    assert tuples(packed_df) == tuples(pack_pieces(pieces_df.repartition(5), 30))


def test_identical_pieces_do_not_cause_partition_skew(spark, planned_as_large):
    packed_df = pack_pieces(
        spark.range(4800, numPartitions=24).select(F.lit(3).alias("length")), 30
    )
    pieces = records(packed_df.withColumn("task", F.spark_partition_id()))
    assert get_validated_sequence_sizes(pieces) == [30] * 480
    assert max(Counter(piece["task"] for piece in pieces).values()) < len(pieces) / 2


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), 8)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    documents_df = create_documents_df(spark, [(1, "a" + " a" * 5), (2, "b b b")])
    sequences_df = assemble_sequences(
        pack_pieces(split_into_pieces(documents_df, sequence_length=8), 8), 8, 9
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in tuples(sequences_df, "n_tokens", "ids")
    ]
    assert actual == [[65, 275, 275, 1], [64, *[257] * 5, 1, 9]]
