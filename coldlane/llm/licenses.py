"""License detection using prioritised regex rules.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.llm.frames import array_literal, doc_id, let, sanitized_text
from coldlane.llm.license_rules import RULES, Rule

# With A-Z lowercased, matches anything except ASCII control characters, spaces and punctuation.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_SCHEMA = (
    "struct<label: string, keywords: array<string>, pattern: string, priority: int,"
    " confidence: double, is_base: boolean, number: int>"
)


def _rule_table(rules: Sequence[Rule]) -> Column:
    rows = [
        rule._asdict() | {"pattern": f"(?<= )(?:{rule.pattern})(?= )", "number": index}
        for index, rule in enumerate(rules)
    ]
    return array_literal(rows, f"array<{_RULE_SCHEMA}>")


def _filter_rules_by_keywords(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules whose keywords all appear in `words`."""
    keywords = array_literal(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )
    return let(
        F.array_intersect(words, keywords),
        lambda matched_keywords: F.filter(
            _rule_table(rules),
            lambda rule: F.forall(
                rule.keywords, lambda word: F.array_contains(matched_keywords, word)
            ),
        ),
    )


def _matches(normalized_text: Column, rule: Column) -> Column:
    """Return a rule's matches as word spans. The leading fields sort enclosing spans first."""

    def build_detection(start: Column, last: Column) -> Column:
        return F.struct(
            start.alias("start"),
            (start - last).alias("longest_first"),
            (-rule.priority).alias("strongest_first"),
            rule.number.alias("rule"),
            (last + 1).alias("stop"),
            *(
                rule[name].alias(name)
                for name in ("label", "priority", "confidence", "is_base")
            ),
        )

    def extract_detections(marked_words: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(marked_words) - 1)
        start_indices = F.filter(indices, lambda i: marked_words[i].startswith("<"))
        last_indices = F.filter(indices, lambda i: marked_words[i].endswith(">"))
        return F.zip_with(start_indices, last_indices, build_detection)

    # Angle brackets never occur in words, so they can safely delimit each match.
    marked_words = F.split(
        F.trim(F.regexp_replace(normalized_text, rule.pattern, "<$0>")), " "
    )
    return F.when(
        F.regexp_like(normalized_text, rule.pattern),
        let(marked_words, extract_detections),
    ).otherwise(F.array())


def _detections(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that pass the keyword prefilter, sorted by position."""

    def match_all(normalized_text: Column) -> Column:
        return F.flatten(
            F.transform(
                _filter_rules_by_keywords(words, rules),
                lambda rule: _matches(normalized_text, rule),
            )
        )

    return F.sort_array(
        let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), match_all)
    )


def _running_max(values: Column) -> Column:
    """Compute the running maximum with a doubling scan; array appends would be quadratic."""

    def scan_step(maxima: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            maxima, lambda value, i: F.greatest(value, F.get(maxima, i - stride))
        )

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))))
    return F.aggregate(steps, values, scan_step)


def _suppress_overlaps(detections: Column) -> Column:
    """Drop detections that overlap one of higher priority or lie within one of equal priority."""

    def filter_at_priority(priority: Column) -> Column:
        def running_max_of(items: Column, get_value) -> Column:
            return _running_max(F.transform(items, get_value))

        span_bounds = F.array(
            running_max_of(
                detections, lambda d: F.when(d.priority == priority, d.stop)
            ),
            running_max_of(detections, lambda d: F.when(d.priority > priority, d.stop)),
            running_max_of(
                F.reverse(detections), lambda d: F.when(d.priority > priority, -d.start)
            ),
        )

        def drop_suppressed(bounds: Column) -> Column:
            def should_keep(detection: Column, i: Column) -> Column:
                contained_in_equal = F.get(bounds[0], i - 1) >= detection.stop
                overlaps_prev_higher = bounds[1][i] > detection.start
                overlaps_next_higher = (
                    -bounds[2][F.size(detections) - 1 - i] < detection.stop
                )
                is_suppressed = F.coalesce(
                    contained_in_equal | overlaps_prev_higher | overlaps_next_higher,
                    F.lit(False),
                )
                return (detection.priority == priority) & ~is_suppressed

            return F.filter(detections, should_keep)

        return let(span_bounds, drop_suppressed)

    return F.sort_array(
        F.flatten(
            F.transform(F.array_distinct(detections.priority), filter_at_priority)
        )
    )


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect license notices in each document.

    Returns `doc_id`, `n_words`, `detections`, `base_detections`, `labels` and `score` per row.
    Each detection has a `label`, a word span `[start, stop)` and the index of its `rule`.
    `detections` holds the matches left after overlap suppression, with ties going to the earlier
    rule. `base_detections` holds all base rule matches. `labels` lists the distinct labels from
    both, and `score` is the highest detection confidence.

    Null or empty texts have no words, no labels and a score of 0. Rows are scanned independently,
    so null ids, duplicate ids and duplicate rows are preserved. Other columns are dropped.
    """

    def select_output_fields(detections: Column) -> Column:
        field_names = ("label", "start", "stop", "rule")
        return F.transform(
            detections,
            lambda d: F.struct(*(d[name].alias(name) for name in field_names)),
        )

    def build_result(
        words: Column, base_detections: Column, resolved: Column
    ) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            select_output_fields(resolved).alias("detections"),
            select_output_fields(base_detections).alias("base_detections"),
            F.sort_array(F.array_union(base_detections.label, resolved.label)).alias(
                "labels"
            ),
            F.coalesce(F.array_max(resolved.confidence), F.lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        def resolve_detections(detections: Column) -> Column:
            base_detections = F.filter(detections, lambda d: d.is_base)
            return let(
                _suppress_overlaps(detections),
                lambda resolved: build_result(words, base_detections, resolved),
            )

        return let(_detections(words, rules), resolve_detections)

    lowercase_text = F.translate(sanitized_text(), _UPPER_CASE, _UPPER_CASE.lower())
    result = let(
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0), scan_words
    )
    return documents.select(doc_id(), F.inline(F.array(result)))
