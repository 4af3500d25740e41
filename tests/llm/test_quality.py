"""Test quality metrics against brute force and check the adaptive per-group thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldlane.llm.corpus import read_documents, read_labels
from coldlane.llm.quality import drop_low_quality, evaluate_quality
from coldlane.llm.quantiles import merge, quantiles, sketch
from coldlane.llm.queries import quality_report
from tests.compare import assert_same_rows, tuples
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_brute_force(spark, corpus_dir):
    rows = tuples(read_documents(spark, corpus_dir), "doc_id", "text")
    report_df = quality_report(spark, corpus_dir)
    assert_same_rows(
        report_df.drop("kept", "failed_rules"),
        [brute_force_quality_metrics(*row) for row in rows],
    )
    assert report_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_quality_filter_agrees_with_unseen_labels(spark, large_dir):
    report_df = quality_report(spark, large_dir).where("NOT base_failed")
    grouped_by_label = report_df.join(read_labels(spark, large_dir), "doc_id").groupBy(
        "quality"
    )
    pass_rates = dict(tuples(grouped_by_label.agg(F.avg(F.col("kept").cast("int")))))
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.1


def test_thresholds_adapt_to_each_group(spark):
    def generate_markup_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", "* ", 40)

    rows = [(n, generate_text(n, 80), "en", "news") for n in range(400)]
    rows += [(n, generate_markup_text(n), "en", None) for n in range(400, 500)]
    outliers = {-1: ("en", "news"), -2: ("en", "tiny"), -3: (None, "tiny")}
    rows += [(n, generate_markup_text(n), *group) for n, group in outliers.items()]
    rows += [(-4, generate_text(0, 80), None, None)]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    failed_rows = tuples(
        evaluate_quality(documents_df).where("NOT kept"), "doc_id", "failed_rules"
    )
    assert failed_rows == [(n, ["symbols"]) for n in sorted(outliers)]
    assert_same_rows(
        drop_low_quality(documents_df),
        documents_df.where(~F.col("doc_id").isin(*outliers)),
    )


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 500 + [rng.lognormvariate(0, 3) for _ in range(3000)]
    df = spark.createDataFrame(
        [(n % 7, x) for n, x in enumerate(values)], ["part", "x"]
    )
    merged_df = merge(sketch(df, ["part"], F.col("x")), [])
    assert_same_rows(merged_df, sketch(df, [], F.col("x")))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    expected = np.quantile(values, [*probabilities.values()], method="inverted_cdf")
    assert tuples(quantiles(merged_df, [], probabilities), *probabilities) == [
        pytest.approx(expected, rel=0.006)
    ]
