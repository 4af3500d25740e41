"""Test the string kernel against its definition and the classifier on held-out texts.

The insults used here are made-up nonsense words.
"""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coldlane.llm import queries
from coldlane.llm.corpus import read_documents, read_labels
from coldlane.llm.queries import toxicity_scores
from coldlane.llm.string_kernel import GAP_DECAY, Landmarks, fit_svm
from coldlane.llm.toxicity import drop_toxic, score_toxicity, training_sample
from coldlane.llm.toxicity_model import Scorer, ToxicityModel, fit_model
from tests.compare import assert_same_rows, to_pandas, tuples
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["gloopwit", "snarfhead", "dunderclod", "zorbling"]
WORDS = ["cart", "cat", "carrot", "aaaaaa", "tractor", "çart", "a"]


def subsequences(word: str) -> Counter:
    padded, weights = f" {word} ", Counter()
    for size in (3, 4):
        for indices in combinations(range(len(padded)), size):
            if (num_skipped := indices[-1] - indices[0] + 1 - size) <= 2:
                weights["".join(padded[index] for index in indices)] += (
                    GAP_DECAY**num_skipped
                )
    return weights


@pytest.fixture(scope="module")
def model():
    sentences = [(f"{generate_text(seed, 10)}.", False) for seed in range(1000)]
    for seed in range(1000, 1120):
        sentences.append(
            (
                f"{generate_text(seed, 5)} {INSULTS[seed % 4]} {generate_text(-seed, 4)}.",
                True,
            )
        )
    return fit_model(sentences, landmarks=128)


def test_kernel_matches_gap_weighted_subsequence_definition():
    vectors = [*map(subsequences, WORDS)]
    gram = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    expected = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    landmarks = Landmarks(WORDS)
    assert np.allclose(landmarks.kernel(WORDS), expected, atol=1e-6)
    assert np.allclose(
        landmarks.embed(WORDS) @ landmarks.embed(WORDS).T, expected, atol=1e-6
    )


def test_svm_margins_match_linear_model_on_landmark_embeddings():
    landmarks = Landmarks(WORDS[:4])
    weights = np.array([1, -2, 0.5, 3])
    expected = landmarks.embed([*WORDS, ""]) @ weights - 1
    assert np.allclose(
        landmarks.machine(weights, -1.0).margins([*WORDS, ""]), expected, atol=1e-6
    )


def test_svm_finds_maximum_margin():
    points = np.array([[1.0, 0], [1, 5], [3, 2], [9, 9]])
    weights, bias = fit_svm(points, np.array([-1.0, -1, 1, 1]), np.full(4, 1000.0))
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.01)


def test_detects_obfuscated_insults(model):
    obfuscated = [
        "GLOOPWIT!",
        "g.l.o.o.p.w.i.t",
        "s n a r f h e a d",
        "snaarfhead",
        "dunxderclod",
    ]
    obfuscated += ["dundrclod", "z0rbling", "zorb-ling", "glooopwit", "zorbliing"]
    texts = [
        f"{generate_text(5000, 6)} {word} {generate_text(5001, 3)}."
        for word in obfuscated
    ]
    assert Scorer(model)(pa.array(texts)).min() >= 0.5
    assert (
        Scorer(model)(
            pa.array([generate_text(seed, 50) for seed in range(6000, 6200)])
        ).max()
        < 0.5
    )


def test_scores_full_text_and_preserves_other_columns(spark, model):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, f"{long_text} zorbling."),
        (2, long_text),
        (3, None),
        (None, ""),
        *[(4, "ba" * 50_000)] * 2,
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    scored_rows = tuples(
        score_toxicity(documents_df, model), "doc_id", "predicted", "toxic"
    )
    assert scored_rows == [
        (doc_id, doc_id == 1, "own toxic") for doc_id in (None, 1, 2, 3, 4, 4)
    ]
    assert_same_rows(
        drop_toxic(documents_df, model), documents_df.where("doc_id IS DISTINCT FROM 1")
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    labels_df = read_labels(spark, large_dir)
    scores = to_pandas(toxicity_scores(spark, large_dir).join(labels_df, "doc_id"))
    assert [*scores.held_out] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    positive_rates = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.01


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_scores_every_row_of_edge_case_and_empty_corpora(spark, request, corpus):
    corpus_path = request.getfixturevalue(corpus)
    scores = to_pandas(toxicity_scores(spark, corpus_path))
    assert len(scores) == read_documents(spark, corpus_path).count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, monkeypatch):
    training_texts = []

    def capture_training_sample(*dfs):
        training_texts.extend(tuples(training_sample(*dfs), "text", "toxic"))
        return ToxicityModel()

    monkeypatch.setattr(queries, "fit_toxicity", capture_training_sample)
    documents_df = create_documents_df(
        spark, [(doc_id, str(doc_id)) for doc_id in range(100)]
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    documents_df.withColumn("toxic", F.col("doc_id") % 2).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    toxicity_scores(spark, str(tmp_path))
    expected = [doc_id for doc_id in range(100) if zlib.crc32(b"%d" % doc_id) % 5]
    assert sorted(int(text) for text, _ in training_texts) == expected


def test_training_sample_respects_text_and_byte_limits(spark):
    rng = random.Random(0)
    documents_df = create_documents_df(
        spark, [(n, f"{rng.random():.{8 + n % 2 * 90}f}") for n in range(200)]
    )
    labels_df = documents_df.withColumn("toxic", F.col("doc_id") % 2)
    sample_df = training_sample(documents_df, labels_df, max_texts=20, max_bytes=550)
    assert Counter(tuples(sample_df, "toxic", "class_size")) == {
        (False, 100): 20,
        (True, 100): 5,
    }
