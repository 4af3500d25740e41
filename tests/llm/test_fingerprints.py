"""Test weighted fingerprints against the exact generalised Jaccard similarity."""

import re
from collections import Counter
from statistics import mean

import pytest

from coldlane.llm import fingerprints
from coldlane.llm.fingerprints import (
    TERM_PATTERN,
    fingerprint_documents,
    weighted_signatures,
)
from tests.compare import records, tuples
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def jaccard_similarity(*texts: str) -> float:
    left_weights, right_weights = (
        Counter({word: n * len(word.encode()) for word, n in Counter(words).items()})
        for words in (re.findall(TERM_PATTERN, text.lower()) for text in texts)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


def compute_signatures(spark, texts: list[str]) -> list[list[int]]:
    signatures_df = weighted_signatures(
        create_documents_df(spark, list(enumerate(texts))), ["doc_id"]
    )
    return [signature for _, signature in tuples(signatures_df)]


@pytest.mark.parametrize(
    "pair",
    [
        lambda n: (f"w{n} " * 9 + f"v{n}", f"w{n} " + f"v{n} " * 9),
        lambda n: (f"w{n} " * 2, f"w{n} " * 3),
        lambda n: (
            generate_text(n, 60),
            f"{generate_text(n, 40)} {generate_text(1000 + n, 20)}",
        ),
        lambda n: (
            generate_text(n, 20) + f" w{n}" * 80,
            generate_text(1000 + n, 20) + f" w{n}" * 100,
        ),
    ],
    ids=["same words", "one word", "edited", "one heavy word"],
)
def test_collision_rate_matches_generalised_jaccard(spark, pair):
    pairs = [pair(seed) for seed in range(300)]
    signatures = compute_signatures(spark, [text for texts in pairs for text in texts])
    collision_rate = mean(
        a == b
        for left, right in zip(signatures[::2], signatures[1::2])
        for a, b in zip(left, right)
    )
    # With 9,600 samples, the standard error is at most 0.005.
    assert collision_rate == pytest.approx(
        mean(jaccard_similarity(*texts) for texts in pairs), abs=0.02
    )


def test_pruning_does_not_change_signatures(spark, monkeypatch):
    texts = [generate_text(seed, 5 * seed) for seed in range(100)]
    pruned = compute_signatures(spark, texts)
    monkeypatch.setattr(fingerprints, "_HOPELESS", 10_000.0)
    assert compute_signatures(spark, texts) == pruned


def test_edge_case_rows_get_consistent_fingerprints(spark):
    rows = records(
        fingerprint_documents(
            with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        edge_case_rows()
    )
    fingerprint_by_text = {row["text"]: row["fingerprint"] for row in rows}
    assert all(row["fingerprint"] == fingerprint_by_text[row["text"]] for row in rows)
    assert (
        fingerprint_by_text[None]
        == fingerprint_by_text[""]
        == "0" * 256
        != fingerprint_by_text["one"]
    )
    assert {(row["key_0"], len(row["signature"])) for row in rows} == {
        ("own key_0", 32)
    }


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0
    result_df = fingerprint_documents(create_documents_df(spark, [(1, "text")]))
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
