"""Test the license scan against brute-force matching of every rule at every position."""

import random
import re

from coldlane.llm.corpus import read_documents
from coldlane.llm.license_rules import BASE_PHRASES, RULES
from coldlane.llm.licenses import scan_licenses
from coldlane.llm.queries import license_report
from tests.compare import assert_same_rows, records, tuples
from tests.llm.corpora import create_documents_df

LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General\nPublic License, version 3": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "cc_by cc by": ["cc-by", "cc-by"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "// SPDX-License-Identifier: MIT License": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Copyright © 2020. Alle Rechte vorbehalten.": ["copyright", "all-rights-reserved"],
    "Tous droits réservés": ["all-rights-reserved"],
    "submit license, acc by, cc bye, mit licenseé, apache licenses": [],
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text: str) -> list[dict]:
    """Return unsuppressed detections, skipping the keyword prefilter and comparing all pairs."""
    padded_text = f" {' '.join(tokenize_words(text))} "
    detections = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", padded_text):
            start = padded_text.count(" ", 1, match.start())
            stop = padded_text.count(" ", 0, match.end())
            detections.append(
                {"label": rule.label, "start": start, "stop": stop, "rule": rule_index}
            )

    def suppresses(other: dict, detection: dict) -> bool:
        priority_diff = (
            RULES[other["rule"]].priority - RULES[detection["rule"]].priority
        )
        if priority_diff:
            return (
                priority_diff > 0
                and other["start"] < detection["stop"]
                and detection["start"] < other["stop"]
            )
        if (other["start"], other["stop"]) == (detection["start"], detection["stop"]):
            return other["rule"] < detection["rule"]
        return (
            other["start"] <= detection["start"] and detection["stop"] <= other["stop"]
        )

    unsuppressed = [
        detection
        for detection in detections
        if not any(suppresses(other, detection) for other in detections)
    ]
    return sorted(unsuppressed, key=lambda detection: detection["start"])


def test_finds_all_base_phrase_occurrences(spark, corpus_dir):
    expected = []
    for doc_id, text in tuples(read_documents(spark, corpus_dir), "doc_id", "text"):
        words = tokenize_words(text)
        matches = [
            (start, label)
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_base": len(matches),
                "first_word": min(matches)[0] if matches else None,
                "last_word": max(matches)[0] if matches else None,
                "base_labels": ",".join(sorted({label for _, label in matches})),
            }
        )
    assert_same_rows(
        license_report(spark, corpus_dir).drop("labels", "score"), expected
    )


def test_selects_most_specific_rule_and_preserves_base_labels(spark):
    rows = records(
        scan_licenses(
            create_documents_df(spark, list(enumerate(LICENSE_NOTICES)))
        ).orderBy("doc_id")
    )
    assert [
        [detection["label"] for detection in row["detections"]] for row in rows
    ] == [*LICENSE_NOTICES.values()]
    assert (rows[0]["labels"], rows[0]["score"]) == (["apache", "apache-2.0"], 0.9)
    assert (rows[-1]["labels"], rows[-1]["score"]) == ([], 0)


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *LICENSE_NOTICES,
        "cc by",
        "nc",
        "sa",
        "mit",
        "license",
        "apache",
        "2 0",
        "gnu",
        "gpl",
        "3",
    ]
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(60)]
    rows = records(
        scan_licenses(create_documents_df(spark, list(enumerate(texts)))).orderBy(
            "doc_id"
        )
    )
    assert [row["detections"] for row in rows] == [*map(brute_force, texts)]


def test_detects_every_repeated_notice_in_long_text(spark):
    (row,) = records(
        scan_licenses(create_documents_df(spark, [(1, "CC BY-NC " * 20_000)]))
    )
    assert len(row["detections"]) == len(row["base_detections"]) == 20_000


def test_every_rule_has_prefilter_keywords_from_its_pattern():
    assert len(RULES) > 200
    assert all(rule.keywords for rule in RULES)
    assert [
        rule
        for rule in RULES
        if not all(word in rule.pattern for word in rule.keywords)
    ] == []


def test_scan_uses_no_python_udfs_or_shuffle(spark, sample_dir):
    plan = (
        license_report(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
