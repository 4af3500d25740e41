"""Test suffix sorting and repeated passage removal against brute force."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from coldlane.llm import suffix_sort
from coldlane.llm.corpus import read_documents
from coldlane.llm.queries import repeated_passage_removal
from coldlane.llm.repeats import remove_repeats
from tests.compare import assert_same_rows, records, tuples
from tests.llm.corpora import (
    create_documents_df,
    sort_in_corpus_order,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(
    rows: list[tuple], min_length: int
) -> dict[tuple, tuple[list, bytes]]:
    """Return the removed spans and retained bytes for each distinct (doc_id, text).

    Rows must already be in corpus order.
    """
    seen, results = set(), {}
    for document in dict.fromkeys(rows):
        data = (document[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[document] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes
    return results


def check_suffix_sort(text: bytes, group_offsets: list[int], modulus: int) -> None:
    starts = np.arange(len(text) + 1)
    data = np.frombuffer(text, np.uint8)
    lengths = len(text) - starts
    order, lcp = suffix_sort.sort_suffixes(
        data, starts, lengths, np.array(group_offsets), modulus
    )
    for group_start, group_stop in zip(group_offsets, group_offsets[1:]):
        expected = sorted(text[start:] for start in range(group_start, group_stop))
        assert [text[start:] for start in order[group_start:group_stop]] == expected
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
        ]
        assert lcp[group_start:group_stop].tolist() == [-1, *expected_lcp]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xff", b"abcdefgh"])
def test_suffixes_are_sorted_within_their_groups(alphabet):
    text = bytes(random.Random(0).choices(alphabet, k=300))
    check_suffix_sort(text, [0, 1, 3, 10, 301], suffix_sort.MODULUS)


def test_retries_sort_on_hash_collision(monkeypatch):
    attempts = []
    original_mergesort = suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort,
        "_mergesort",
        lambda *args: attempts.append(1) or original_mergesort(*args),
    )
    check_suffix_sort(b"abracadabra alakazam", [0, 21], modulus=53)
    assert len(attempts) > 1


def test_query_matches_brute_force(spark, corpus_dir):
    rows = sort_in_corpus_order(read_documents(spark, corpus_dir))
    results = brute_force_remove_repeats(rows, 100)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_removed": sum(stop - start for start, stop in results[doc_id, text][0]),
            "n_spans": len(results[doc_id, text][0]),
            "kept_sha256": sha256(results[doc_id, text][1]).hexdigest(),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(repeated_passage_removal(spark, corpus_dir), expected)


@pytest.mark.parametrize(("size", "crowded"), [(16, 4096), (17, 3), (100, 1)])
def test_overlapping_repeats_match_brute_force_regardless_of_partitioning(
    spark, size, crowded
):
    rng = random.Random(size)
    fragments = ["".join(rng.choices("ab", k=rng.randint(1, size))) for _ in range(12)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(150)
    ]
    actual = records(remove_repeats(create_documents_df(spark, rows), size, crowded))
    expected = brute_force_remove_repeats(rows, size)
    for row in actual:
        spans = [(span["start"], span["stop"]) for span in row["spans"]]
        assert (spans, row["kept_bytes"]) == expected[rows[row["doc_id"]]]
    assert len(actual) == len(rows)


def test_matches_require_min_length_and_never_cross_documents(spark):
    passage = generate_text(0, 40).encode("ascii", "ignore").decode()[:100]
    texts = [
        passage[:50],
        passage[50:],
        f"é{passage}é",
        f"<{passage[:99]}>",
        f"©{passage}è!",
        None,
    ]
    cleaned_df = remove_repeats(
        with_conflicting_columns(
            create_documents_df(spark, list(enumerate(texts)))
        ).coalesce(1)
    )
    expected = [*texts[:4], "!", None]
    assert tuples(cleaned_df, "doc_id", "text") == list(enumerate(expected))
    assert set(tuples(cleaned_df, "doc_order", "count")) == {
        ("own doc_order", "own count")
    }
