"""Document quality rules with adaptive thresholds per language and source.

Fixed cutoffs do not generalize: word length varies by language, and a symbol limit that suits prose
does not suit a programming forum. Instead, a document fails if it lies far outside the quartiles of
its own group. Unlike a percentile cutoff, this removes nothing from a group without outliers.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.llm.arrays import (
    count_true,
    flatten,
    is_space,
    parent_indices,
    row_ids,
    split_words,
)
from coldlane.llm.frames import (
    DOCUMENT_KEY,
    doc_id,
    document_key,
    filter_by_keys,
    map_texts,
    checkpoint_and_cleanup,
    sanitized_text,
)
from coldlane.llm.quantiles import merge, quantiles, sketch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Allowed distance beyond a quartile, in interquartile ranges; 3 is Tukey's "far out" fence.
TOLERANCE = 3.0

# Smaller groups fall back to language-level thresholds, then to corpus-level thresholds.
MIN_GROUP_DOCUMENTS = 100

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ALL_COUNT_COLUMNS = (*COUNT_COLUMNS, "n_lines", "n_capitals")


class Rule(NamedTuple):
    """An outlier check on a ratio of two counts: high values fail, as do low ones if `two_sided`.

    `min_spread` is a floor for the interquartile range, which is often 0.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    # Long texts repeat word trigrams by chance, so this rule is the most lenient.
    Rule("repeated_words", "n_repeat_words", "n_words", 0.15),
)


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _with_counts(block: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten(block["text"])
    words = split_words(data, offsets)
    row_indices = parent_indices(words.offsets)
    word_ids = words.ids
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigram_ids = row_ids(
        np.column_stack(
            [
                row_indices[starts],
                word_ids[starts],
                word_ids[starts + 1],
                word_ids[starts + 2],
            ]
        )
    )
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    is_space_or_continuation = is_space(data) | (data >> 6 == 0b10)
    is_symbol = reduce(np.logical_or, (data == symbol for symbol in b"#*$%&|<>"))
    line_counts = np.array(
        [*map(_line_counts, block["text"].cast(pa.binary()).to_pylist())]
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(offsets) - count_true(is_space_or_continuation, offsets),
        "n_symbols": count_true(is_symbol, offsets),
        "n_dup_lines": line_counts[:, 1],
        "n_repeat_words": count_true(in_repeated_trigram, words.offsets),
        "n_lines": line_counts[:, 0],
        "n_capitals": count_true((data >= ord("A")) & (data <= ord("Z")), offsets),
    }
    passthrough_columns = {
        name: block[name] for name in (*DOCUMENT_KEY, "doc_id", "lang", "source")
    }
    return pa.record_batch(passthrough_columns | counts)


def measure_documents(documents: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules and flag rows that fail either base rule.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words in trigrams that occur more than once.
    """
    group_cols = (F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    texts = documents.select(*document_key(), doc_id(), *group_cols, sanitized_text())
    count_fields = ", ".join(f"{name} long" for name in _ALL_COUNT_COLUMNS)
    schema = f"doc_order long, text_hash long, doc_id long, lang string, source string, {count_fields}"
    metrics = map_texts(texts, lambda batches: map(_with_counts, batches), schema)
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _ratio(rule: Rule) -> Column:
    return F.try_divide(rule.numerator, rule.denominator)


def _null_safe_join_keys() -> dict[str, Column]:
    """Return struct join keys so that a null language or source matches like any other value."""
    return {"language": F.struct("lang"), "group": F.struct("lang", "source")}


def adaptive_thresholds(
    metrics: DataFrame,
    rules: Sequence[Rule] = RULES,
    tolerance: float = TOLERANCE,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute the `low` and `high` thresholds for each `lang`, `source` and `rule`.

    Thresholds are estimated from all documents that pass the base rules.
    """
    ratios = F.create_map(
        *(expr for rule in rules for expr in (F.lit(rule.name), _ratio(rule)))
    )
    rule_values = metrics.where("NOT base_failed").withColumns(_null_safe_join_keys())
    rule_values = rule_values.select(
        "language", "group", F.explode(ratios).alias("rule", "value")
    )
    sketches = checkpoint_and_cleanup(
        sketch(rule_values, ["rule", "language", "group"], F.col("value"))
    )

    def compute_quartiles(
        output_col: str, group_cols: list[str], min_count: int
    ) -> DataFrame:
        estimates = quantiles(
            merge(sketches, group_cols), group_cols, {"lower": 0.25, "upper": 0.75}
        )
        valid_quartiles = F.when(
            F.col("n_values") >= min_count, F.struct("lower", "upper")
        )
        return estimates.select(*group_cols, valid_quartiles.alias(output_col))

    quartiles_by_level = (
        compute_quartiles("own", ["rule", "language", "group"], min_group_documents)
        .join(
            compute_quartiles("wider", ["rule", "language"], min_group_documents),
            ["rule", "language"],
        )
        .join(compute_quartiles("corpus", ["rule"], 0), "rule")
    )

    def get_rule_setting(name: str) -> Column:
        return F.coalesce(
            *(F.when(F.col("rule") == rule.name, getattr(rule, name)) for rule in rules)
        )

    quartiles = F.coalesce("own", "wider", "corpus")
    margin = tolerance * F.greatest(
        quartiles["upper"] - quartiles["lower"], get_rule_setting("min_spread")
    )
    low = F.when(get_rule_setting("two_sided"), quartiles["lower"] - margin).otherwise(
        0.0
    )
    high = quartiles["upper"] + margin
    return quartiles_by_level.select(
        "group.*", "rule", low.alias("low"), high.alias("high")
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    tolerance: float = TOLERANCE,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the `measure_documents` columns plus `failed_rules` and a `kept` flag for each row.

    Null, empty and short texts fail the base rules. A null `lang` or `source` forms its own
    group. Thresholds are inclusive. Duplicate rows are each counted and evaluated.
    Other columns are dropped.
    """
    metrics = checkpoint_and_cleanup(measure_documents(documents))
    thresholds = adaptive_thresholds(metrics, rules, tolerance, min_group_documents)
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    group_key = _null_safe_join_keys()["group"].alias("group")
    group_thresholds = checkpoint_and_cleanup(
        thresholds.groupBy(group_key).agg(bounds_by_rule.alias("limits"))
    )

    def rule_name_if_failed(rule: Rule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(~_ratio(rule).between(bounds.low, bounds.high), rule.name)

    # Spark broadcasts the threshold table if it is small, and otherwise splits skewed partitions.
    evaluated = metrics.select("*", group_key).join(group_thresholds, "group", "left")
    evaluated = evaluated.withColumn(
        "failed_rules", F.array_compact(F.array(*map(rule_name_if_failed, rules)))
    )
    passes_all_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.select(
        *metrics.columns, "failed_rules", passes_all_rules.alias("kept")
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    return filter_by_keys(
        documents,
        evaluate_quality(documents, rules).where("kept").select(*DOCUMENT_KEY),
    )
