"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from coldlane.llm import near_duplicates
from coldlane.llm.corpus import read_documents
from coldlane.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from coldlane.llm.queries import near_duplicate_components
from coldlane.llm.shingles import SimilarityConfig
from tests.compare import assert_same_rows, tuples
from tests.llm.corpora import (
    create_documents_df,
    edited,
    sort_in_corpus_order,
    generate_text,
    with_conflicting_columns,
)


def extract_shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(
    rows: list[tuple], threshold_percent: int
) -> list[dict]:
    shingle_sets, roots = [extract_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and roots[i] != roots[j]
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                new_root, old_root = sorted((roots[i], roots[j]))
                roots = [new_root if root == old_root else root for root in roots]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": rows[root][0],
            "kept": rows[root][0] == doc_id,
        }
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_near_duplicates(
        sort_in_corpus_order(read_documents(spark, corpus_dir)), 85
    )
    assert_same_rows(near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(("percent", "cell_nodes"), [(85, 400), (80, 7)])
def test_borderline_groups_chains_and_shared_passages_match_brute_force(
    spark, percent, cell_nodes
):
    base_text = generate_text(0, 150)
    passage = generate_text(1, 60)
    words = generate_text(2, 900).split()
    texts = [edited(base_text, seed, 1 + seed % 4) for seed in range(120)]
    texts += [f"{passage} {generate_text(seed, seed % 25)}" for seed in range(200, 300)]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 700, 12)]
    # The first three texts have 17, 20 and 25 shingles, so they meet each threshold exactly.
    texts += [
        generate_text(3, 21),
        generate_text(3, 24),
        generate_text(3, 29),
        "a b",
        "A\tB",
        "a b c",
        "É b",
        "é b",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(percent), cell_nodes
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, percent))


def test_tile_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    tile_counts = []
    original_connected = near_duplicates._connected

    def connected_spy(members, pairs, similarity):
        tile_counts.append(pairs.count())
        return original_connected(members, pairs, similarity)

    monkeypatch.setattr(near_duplicates, "_connected", connected_spy)
    rows = [(seed, edited(generate_text(0, 400), seed, 1)) for seed in range(1000)]
    groups_df = near_duplicate_groups(create_documents_df(spark, rows), cell_nodes=20)
    assert set(tuples(groups_df, "component_id")) == {(0,)}
    assert sum(tile_counts) <= 2 * 1000 / 20 + 10


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (4, edited(text, 0, 1)),
        (3, text),
        (3, text),
        (None, text),
        (3, "x"),
        (8, ""),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = sorted([(3, text), (3, "x"), (8, ""), (9, "")])
    assert tuples(deduplicated_df, "doc_id", "text", "node") == [
        (*row, "own node") for row in expected
    ]


def test_rejects_sketch_too_small_for_miss_rate():
    assert SimilarityConfig(85).allowed_misses == 28
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(50, sketch_size=8).allowed_misses
