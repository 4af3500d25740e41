"""Boilerplate line removal, including lines with variable fields such as names, dates or counts.

Lines are parsed like log messages (based on He et al., "Drain", 2017). A fixed-depth parse tree
assigns each line to a *leaf* by token count and leading tokens. Within a leaf, variable tokens are
replaced with a wildcard to form the line's *template*. They are identified from per-position token
counts, so the result does not depend on line order or leaf size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    let,
    checkpoint_and_cleanup,
    sanitized_text,
    join_document_results,
)

WILDCARD = "<*>"
MIN_DOCUMENTS = 10
LEADING_TOKENS = 2
MIN_SIMILARITY = 0.7


def _tokenize(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _mask_variables(tokens: Column) -> Column:
    """Replace every token that contains a digit with the wildcard."""
    return F.transform(
        tokens, lambda token: F.when(token.rlike(r"\d"), WILDCARD).otherwise(token)
    )


def _leaf_id(tokens: Column, leading_tokens: int) -> Column:
    """Hash the line's parse tree path into a leaf id, or return null for a blank line."""
    path_hash = F.xxhash64(
        F.size(tokens), _mask_variables(F.slice(tokens, 1, leading_tokens))
    )
    return F.when(F.size(tokens) > 0, path_hash)


def _mask_line(tokens: Column) -> Column:
    """Return the masked line. Numeric-only lines stay unmasked so table rows remain distinct."""
    has_words = F.exists(
        tokens, lambda token: ~token.rlike(r"\d") & token.rlike(r"\p{L}")
    )
    return F.array_join(
        F.when(has_words, _mask_variables(tokens)).otherwise(tokens), " "
    )


def _candidate_lines(
    documents: DataFrame, leading_tokens: int, min_documents: int
) -> DataFrame:
    """Collect `line_numbers` per document and masked line (`shape`).

    Only leaves with at least `min_documents` lines are included.
    """
    texts_df = documents.select(*document_key(), sanitized_text())
    lines_df = texts_df.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    leaf_id = let(
        _tokenize(F.col("line")), lambda tokens: _leaf_id(tokens, leading_tokens)
    )
    line_leaves_df = checkpoint_and_cleanup(
        lines_df.select(*DOCUMENT_KEY, "number", leaf_id.alias("leaf"))
    ).where(F.isnotnull("leaf"))
    frequent_leaves_df = checkpoint_and_cleanup(
        line_leaves_df.groupBy("leaf").count().where(F.col("count") >= min_documents)
    )
    candidates = line_leaves_df.join(frequent_leaves_df, "leaf", "semi").groupBy(
        *DOCUMENT_KEY
    )
    candidates = candidates.agg(
        F.collect_set(F.struct("number", "leaf")).alias("wanted")
    )

    def add_shapes(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "shape", let(_tokenize(all_lines[line.number]), _mask_line)
            ),
        )

    masked_df = texts_df.join(candidates, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.inline(let(F.split("text", "\n"), add_shapes))
    )
    line_numbers = F.collect_set("number").alias("line_numbers")
    return checkpoint_and_cleanup(
        masked_df.groupBy(*DOCUMENT_KEY, "leaf", "shape").agg(line_numbers)
    )


def _extract_templates(lines_df: DataFrame, min_similarity: float) -> DataFrame:
    """Derive the `template` for each `shape_id`.

    A token's support is the number of lines in the leaf with that token at the same position,
    counting identical lines once per document. A line's baseline is the lowest support among the
    top `min_similarity` fraction of its tokens, ranked by support. Tokens with less than half the
    baseline support are replaced with the wildcard.
    """
    shapes_df = lines_df.groupBy("leaf", "shape_id").agg(
        F.first("shape").alias("shape"), F.count("*").alias("lines")
    )
    tokens = F.posexplode(F.split("shape", " ")).alias("position", "token")
    tokens_df = shapes_df.select("leaf", "shape_id", "lines", tokens)
    token_key = ["leaf", "position", "token"]
    support_df = checkpoint_and_cleanup(
        tokens_df.groupBy(*token_key).agg(F.sum("lines").alias("support"))
    )
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("position", "token", "support"))
    )
    shape_fields_df = (
        tokens_df.join(support_df, token_key)
        .groupBy("shape_id")
        .agg(sorted_fields.alias("fields"))
    )
    baseline_rank = F.ceil(F.round(F.size("fields") * min_similarity, 9)).cast("int")

    def mask_rare_tokens(baseline: Column) -> Column:
        return F.transform(
            "fields",
            lambda field: F.when(2 * field.support < baseline, WILDCARD).otherwise(
                field.token
            ),
        )

    template = let(
        F.element_at(F.sort_array("fields.support", asc=False), baseline_rank),
        mask_rare_tokens,
    )
    return shape_fields_df.select(
        "shape_id", F.array_join(template, " ").alias("template")
    )


def find_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find occurrences of templates that appear in at least `min_documents` documents.

    Returns `DOCUMENT_KEY`, zero-based `line_numbers`, the `template`, its document frequency
    (`n_documents`), and `is_first`, which flags the first document containing the template.
    """
    lines_df = _candidate_lines(documents, leading_tokens, min_documents)
    lines_df = lines_df.withColumn("shape_id", F.unhex(F.md5("shape")))
    parsed_df = lines_df.join(
        checkpoint_and_cleanup(_extract_templates(lines_df, min_similarity)), "shape_id"
    )
    line_numbers = F.sort_array(F.flatten(F.collect_list("line_numbers"))).alias(
        "line_numbers"
    )
    occurrences_df = checkpoint_and_cleanup(
        parsed_df.groupBy(*DOCUMENT_KEY, "template").agg(line_numbers)
    )
    template_stats_df = occurrences_df.groupBy("template").agg(
        F.count("*").alias("n_documents"), F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    recurring_df = checkpoint_and_cleanup(
        template_stats_df.where(F.col("n_documents") >= min_documents)
    )
    is_first = (F.struct(*DOCUMENT_KEY) == F.col("first")).alias("is_first")
    matches_df = occurrences_df.join(recurring_df, "template")
    return matches_df.select(
        *DOCUMENT_KEY, "line_numbers", "template", "n_documents", is_first
    )


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    min_similarity: float = MIN_SIMILARITY,
    keep_first: bool = False,
) -> DataFrame:
    """Drop lines from `text` whose template occurs in at least `min_documents` documents.

    If `keep_first` is set, the first document containing a template keeps those lines, so heavily
    duplicated text is not removed entirely. Adds `n_lines` and `dropped_lines` (line numbers).

    Text is split on line feeds, and blank lines are always kept. Null and empty texts are unchanged
    and have zero lines. Repeats within a document and duplicate rows count once. All rows and
    other columns are preserved.
    """
    recurring_df = find_recurring_lines(
        documents, min_documents, leading_tokens, min_similarity
    )
    if keep_first:
        recurring_df = recurring_df.where(~F.col("is_first"))
    line_numbers = F.sort_array(F.flatten(F.collect_list("line_numbers")))
    dropped_df = checkpoint_and_cleanup(
        recurring_df.groupBy(*DOCUMENT_KEY).agg(line_numbers.alias("dropped"))
    )
    lines = F.split("text", "\n")
    drop_indices = F.col("dropped")

    def rebuild_text(all_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: all_lines[i]), "\n")

    columns = {
        "text": F.when(drop_indices.isNull(), F.col("text")).otherwise(
            let(lines, rebuild_text)
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines)).otherwise(0).cast("long"),
        "dropped_lines": F.coalesce(drop_indices, F.array()),
    }
    return join_document_results(documents, dropped_df, columns)
