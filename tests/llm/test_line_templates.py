"""Test template-based line deduplication against a brute-force implementation."""

import math
import re
from collections import Counter, defaultdict

from coldlane.llm.corpus import read_documents
from coldlane.llm.line_templates import drop_recurring_lines, find_recurring_lines
from coldlane.llm.queries import template_line_dedup
from tests.compare import assert_same_rows, tuples
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def parse(line: str) -> tuple[tuple, tuple]:
    """Return a line's leaf key (token count and first two masked tokens) and its shape.

    The shape is the masked token sequence, or the raw tokens if masking leaves no letters.
    """
    tokens = re.findall(r"[^\x20\x09-\x0d]+", line)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    has_words = any(character.isalpha() for token in masked for character in token)
    return (len(tokens), *masked[:2]), tuple(masked if has_words else tokens)


def brute_force_line_templates(rows: list[tuple], min_documents: int) -> list[dict]:
    parsed = {
        row: {*map(parse, (row[1] or "").split("\n"))} - {parse("")} for row in rows
    }
    lines = [line for doc_lines in parsed.values() for line in doc_lines]
    support = Counter(
        (leaf, *field) for leaf, shape in lines for field in enumerate(shape)
    )
    templates, docs_by_template = {}, defaultdict(set)
    for row, doc_lines in parsed.items():
        for leaf, shape in doc_lines:
            counts = [support[leaf, *field] for field in enumerate(shape)]
            baseline_support = sorted(counts)[-math.ceil(7 * len(shape) / 10)]
            template = tuple(
                "<*>" if 2 * n < baseline_support else word
                for word, n in zip(shape, counts)
            )
            templates[leaf, shape] = template
            docs_by_template[template].add(row)
    expected = []
    for doc_id, text in rows:
        raw_lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in raw_lines
            if len(docs_by_template[templates.get(parse(line))]) < min_documents
        ]
        counts = {
            "n_lines": len(raw_lines),
            "n_dropped": len(raw_lines) - len(retained_lines),
        }
        expected.append(
            {"doc_id": doc_id, "text": text and "\n".join(retained_lines)} | counts
        )
    return expected


def make_page(seed: int) -> str:
    author = generate_text(seed, 3).replace(" ", "")
    return "\n".join(
        [
            f"Posted by {author} in the forum on 2024-01-{seed}",
            f"Posted by {generate_text(100 + seed, 6)}",
            "",
            f"{seed} {seed * 7} {seed * 13}",
            "Accept  all cookies\r" if seed % 2 else "Accept all cookies",
        ]
    )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = tuples(read_documents(spark, corpus_dir), "doc_id", "text")
    assert_same_rows(
        template_line_dedup(spark, corpus_dir), brute_force_line_templates(rows, 10)
    )


def test_masks_names_and_numbers_but_not_prose_or_tables(spark):
    recurring_df = find_recurring_lines(
        create_documents_df(
            spark, [(doc_id, make_page(doc_id)) for doc_id in range(30)]
        )
    )
    assert set(tuples(recurring_df, "template", "n_documents")) == {
        ("Posted by <*> in the forum on <*>", 30),
        ("Accept all cookies", 30),
    }


def test_keep_first_preserves_first_document_and_duplicates_count_once(spark):
    repeated_lines = "\n".join(["la la la"] * 5)
    rows = [
        (None, "menu"),
        (5, "menu\n\nfive\nmenu"),
        (2, "two\nmenu"),
        *[(7, repeated_lines)] * 3,
    ]
    cleaned_df = drop_recurring_lines(
        with_conflicting_columns(create_documents_df(spark, rows)), 3, keep_first=True
    )
    assert tuples(cleaned_df, "doc_id", "text", "dropped_lines", "n_lines", "leaf") == [
        (None, "", [0], 1, "own leaf"),
        (2, "two\nmenu", [], 2, "own leaf"),
        (5, "\nfive", [0, 3], 4, "own leaf"),
        *[(7, repeated_lines, [], 5, "own leaf")] * 3,
    ]
