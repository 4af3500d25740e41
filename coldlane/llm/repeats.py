"""Exact substring deduplication with a sparse suffix array, keeping only first occurrences.

A *window* is a substring of `min_bytes` bytes within one document. Its *anchor* is its minimizer,
the short substring with the smallest hash, so identical windows have the same anchor at the same
offset. The windows of a document that share an anchor form a *segment*.

1. Only segments whose anchor occurs more than once can contain duplicates. Count anchors to find
   these candidates, and extract the *excerpts* of text that they cover.
2. Group the candidates by *site*, a key derived from the anchor. Hot anchors are split across
   many sites to avoid skew.
3. Suffix-sort the text after and before each anchor, and use the two LCP arrays to find identical
   windows. The first occurrence of each is *new*. All other candidates are duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.llm.arrays import block_slices, flatten, row_ids, run_offsets
from coldlane.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    document_key,
    let,
    map_texts,
    checkpoint_and_cleanup,
    sanitized_text,
    join_document_results,
)
from coldlane.llm.suffix_sort import sort_suffixes

MIN_BYTES = 100

# Anchors that occur more often than this have their segments spread across tasks to avoid skew.
HOT_KEY_THRESHOLD = 4096

_FIELDS = ("place", "first", "stop", "hot")
_WINDOWS_PER_BATCH = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


def _anchor_bytes(min_bytes: int) -> int:
    return max(size for size in (8, 16, 32) if 2 * size <= min_bytes)


def _anchor_runs(
    data: np.ndarray, batch_start: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash, position and first window for the batch at `batch_start`."""
    data = data[batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes - 1]
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    hashed_bytes = 8
    while hashed_bytes < _anchor_bytes(min_bytes):
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-hashed_bytes] * _HASH_MULTIPLIER + hashes[hashed_bytes:]
        ) * _HASH_MULTIPLIER
        hashed_bytes *= 2
    minimizers = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    hashes_per_window = min_bytes - hashed_bytes + 1
    n_compared = 1
    while step := min(n_compared, hashes_per_window - n_compared):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_compared += step
    run_starts = run_offsets(minimizers)[:-1]
    positions = (minimizers[run_starts] & _LOW_32_MASK).astype(np.int64)
    return (
        hashes[positions].view(np.int64),
        batch_start + positions,
        batch_start + run_starts,
    )


def _block_segments(batch: pa.RecordBatch, min_bytes: int) -> Batches:
    data, offsets = flatten(batch["text"])
    batch_starts = range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH)
    if not batch_starts:
        return
    runs = np.hstack(
        [_anchor_runs(data, batch_start, min_bytes) for batch_start in batch_starts]
    )
    anchor_hashes, positions, starts = runs[:, run_offsets(runs[1])[:-1]]
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_indices + 1] - min_bytes + 1
    )
    starts = np.maximum(starts, offsets[row_indices])
    position_columns = {"place": positions, "first": starts, "stop": stops}
    yield pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
        | {"anchor": anchor_hashes}
        | {
            name: np.int32(values - offsets[row_indices])
            for name, values in position_columns.items()
        }
    ).filter(starts < stops)


def _extract_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each segment's `anchor` hash, anchor offset (`place`) and windows `[first, stop)`."""
    return map_texts(
        texts,
        lambda batches: (
            segments
            for batch in batches
            for segments in _block_segments(batch, min_bytes)
        ),
        "doc_order long, text_hash long, anchor long, place int, first int, stop int",
    )


def _first_occurrences(segments: DataFrame) -> DataFrame:
    return segments.groupBy("site", "content", "lead").agg(
        F.min("origin").alias("origin")
    )


def _split_into_strips(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Split segments into two-window strips, deriving `site` from the bytes both windows share.

    Distinct strips at one site differ only in their outer bytes, so there are at most 257^2.
    """
    max_lead = F.col("lead")
    min_lead = max_lead - F.octet_length("content") + min_bytes
    pair_indices = F.sequence(F.shiftright(min_lead, 1), F.shiftright(max_lead, 1))
    even_lead = 2 * F.col("pair")
    first_lead = F.least(even_lead + 1, max_lead)
    last_lead = F.greatest(even_lead, min_lead)
    shared_bytes = F.substring("content", max_lead - even_lead + 1, min_bytes - 1)
    return segments.withColumn("pair", F.explode(pair_indices)).select(
        F.xxhash64(shared_bytes, "pair").alias("site"),
        F.substring(
            "content", max_lead - first_lead + 1, first_lead - last_lead + min_bytes
        ).alias("content"),
        first_lead.alias("lead"),
        "origin",
    )


def _distinct_segments(batches: Batches) -> Batches:
    """Yield the first occurrence of each segment in corpus order, in batches of complete sites."""
    for sites in (batch["segments"] for batch in batches):
        for site_slice in block_slices(
            sites.value_lengths().to_numpy(), _SEGMENTS_PER_BATCH
        ):
            segments = pa.RecordBatch.from_struct_array(sites[site_slice].flatten())
            segments = segments.append_column(
                "site", pc.list_parent_indices(sites[site_slice])
            )
            dedup_keys = (
                segments["site"],
                segments["lead"],
                segments["content"].dictionary_encode().indices,
            )
            yield segments.take(
                np.unique(row_ids(np.column_stack(dedup_keys)), return_index=True)[1]
            )


def _first_seen_windows(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the ranges of windows that do not occur in an earlier segment of the same site."""
    data, offsets = flatten(segments["content"])
    max_lead = segments["lead"].to_numpy().astype(np.int64)
    min_lead = max_lead - np.diff(offsets) + min_bytes
    anchor_positions = offsets[:-1] + max_lead
    site_offsets = run_offsets(segments["site"].to_numpy())
    forward_order, forward_lcp = sort_suffixes(
        data, anchor_positions, offsets[1:] - anchor_positions, site_offsets
    )
    reverse_order, reverse_lcp = sort_suffixes(
        data[::-1], len(data) - anchor_positions, max_lead, site_offsets
    )
    forward_rank = np.argsort(forward_order)
    reverse_rank = np.argsort(reverse_order)
    is_first_seen = np.zeros((len(max_lead), max_lead.max() + 3), np.int8)
    for lead in range(max_lead.max() + 1):
        row_indices = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        window_keys = (
            np.cumsum(forward_lcp < min_bytes - lead)[forward_rank[row_indices]] << 32
        )
        window_keys |= np.cumsum(reverse_lcp < lead)[reverse_rank[row_indices]]
        is_first_seen[
            row_indices[np.unique(window_keys, return_index=True)[1]], lead + 1
        ] = 1
    row_indices, boundaries = np.nonzero(np.diff(is_first_seen))
    source_segments = segments.take(row_indices[::2])
    after_anchor = source_segments["place"].to_numpy() + 1
    starts = np.int32(after_anchor - boundaries[1::2])
    stops = np.int32(after_anchor - boundaries[::2])
    return pa.record_batch(
        {name: source_segments[name] for name in DOCUMENT_KEY}
        | {"first": starts, "stop": stops}
    )


def _duplicate_spans(candidates: Column, first_seen: Column, min_bytes: int) -> Column:
    """Return the merged byte spans covered by candidate windows that are not first occurrences."""
    starts = F.sort_array(F.concat(candidates["first"], first_seen["stop"]))
    stops = F.sort_array(F.concat(candidates["stop"], first_seen["first"]))

    def build_span(start: Column, stop: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"))

    def merge_spans(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["stop"] < right["start"], F.lit(True))

        opening_spans = F.filter(
            spans, lambda span, i: has_gap(F.get(spans, i - 1), span)
        )
        closing_spans = F.filter(
            spans, lambda span, i: has_gap(span, F.get(spans, i + 1))
        )
        return F.zip_with(opening_spans["start"], closing_spans["stop"], build_span)

    spans = F.zip_with(
        starts, stops, lambda start, stop: build_span(start, stop + (min_bytes - 1))
    )
    return let(
        F.filter(spans, lambda span: span["stop"] - span["start"] >= min_bytes),
        merge_spans,
    )


def _candidate_segments(
    texts: DataFrame, min_bytes: int, hot_key_threshold: int
) -> DataFrame:
    """Collect segments with non-unique anchors by `DOCUMENT_KEY`, one compact array per field."""
    segments = _extract_segments(texts, min_bytes)
    repeated_anchors = checkpoint_and_cleanup(
        segments.groupBy("anchor").count().where("count > 1")
    )
    candidates = segments.join(repeated_anchors, "anchor").withColumn(
        "hot", F.col("count") > hot_key_threshold
    )
    by_document = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*_FIELDS))).alias("all")
    )
    field_arrays = (F.col("all")[name].alias(name) for name in _FIELDS)
    return checkpoint_and_cleanup(
        by_document.select(*DOCUMENT_KEY, F.struct(*field_arrays).alias("candidates"))
    )


def _extract_excerpts(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Return each run of overlapping `candidates` with its bytes (`data`) and offset (`base`)."""
    starts = F.col("candidates.first")
    stops = F.col("candidates.stop")

    def is_run_boundary(i: Column) -> Column:
        return F.coalesce(
            F.get(starts, i) - F.get(stops, i - 1) >= min_bytes, F.lit(True)
        )

    def slice_excerpts(data: Column, boundaries: Column) -> Column:
        def build_excerpt(start_index: Column, i: Column) -> Column:
            base_offset = starts[start_index]
            count = boundaries[i + 1] - start_index
            size = stops[start_index + count - 1] + (min_bytes - 1) - base_offset
            candidate_fields = (
                F.slice(f"candidates.{name}", start_index + 1, count).alias(name)
                for name in _FIELDS
            )
            excerpt_bytes = F.substring(data, base_offset + 1, size).alias("data")
            return F.struct(base_offset.alias("base"), excerpt_bytes, *candidate_fields)

        return F.transform(
            F.slice(boundaries, 1, F.size(boundaries) - 1), build_excerpt
        )

    def split_into_excerpts(data: Column) -> Column:
        boundaries_expr = F.filter(
            F.sequence(F.lit(0), F.size(starts)), is_run_boundary
        )
        return let(boundaries_expr, lambda boundaries: slice_excerpts(data, boundaries))

    return documents.select(
        *DOCUMENT_KEY, F.inline(let(F.col("text").cast("binary"), split_into_excerpts))
    )


def _segments_by_site(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Group `segments` by site, each with its `content` and the anchor's offset in it (`lead`)."""

    def slice_segments(data: Column) -> Column:
        def read_bytes(start: Column, size: Column | int) -> Column:
            return F.substring(data, start - F.col("base") + 1, size)

        def build_segment(anchor_position: Column, i: Column) -> Column:
            start, stop, is_hot = (F.col(name)[i] for name in ("first", "stop", "hot"))
            return F.struct(
                F.xxhash64(read_bytes(anchor_position, _anchor_bytes(min_bytes))).alias(
                    "site"
                ),
                read_bytes(start, stop - start + min_bytes - 1).alias("content"),
                (anchor_position - start).alias("lead"),
                F.struct(*DOCUMENT_KEY, anchor_position.alias("place")).alias("origin"),
                is_hot.alias("hot"),
            )

        return F.transform("place", build_segment)

    segments = excerpts.select(F.inline(let(F.col("data"), slice_segments)))
    strips = _first_occurrences(
        _split_into_strips(_first_occurrences(segments.where("hot")), min_bytes)
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("origin.*", "lead", "content"))
    )
    by_site = segments.where("NOT hot").drop("hot").union(strips).groupBy("site")
    return by_site.agg(sorted_segments.alias("segments")).drop("site")


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return, per `DOCUMENT_KEY`, the byte `spans` of windows that occur earlier in the corpus."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    texts = documents.select(*document_key(), sanitized_text())
    candidates = _candidate_segments(texts, min_bytes, hot_key_threshold)
    # Free the shuffled texts before shuffling the segments, which are larger because they overlap.
    excerpts = checkpoint_and_cleanup(
        _extract_excerpts(texts.join(candidates, DOCUMENT_KEY), min_bytes)
    )
    window_ranges = _segments_by_site(excerpts, min_bytes).mapInArrow(
        lambda batches: (
            _first_seen_windows(segments, min_bytes)
            for segments in _distinct_segments(batches)
        ),
        "doc_order long, text_hash long, first int, stop int",
    )
    first_seen = window_ranges.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("first", "stop")).alias("new")
    )
    spans = _duplicate_spans(
        F.col("candidates"), F.coalesce("new", F.array()), min_bytes
    )
    return checkpoint_and_cleanup(
        candidates.join(first_seen, DOCUMENT_KEY, "left").select(
            *DOCUMENT_KEY, spans.alias("spans")
        )
    )


def _iter_retained_chunks(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist()
    ):
        boundaries = [
            0,
            *(offset for span in removed_spans or () for offset in span.values()),
            None,
        ]
        yield (
            [text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]
            if text
            else []
        )


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_chunks(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded_chunks = (
        [chunk.decode(errors="ignore") for chunk in chunks]
        for chunks in _iter_retained_chunks(texts, spans)
    )
    return pa.array(map("".join, decoded_chunks), pa.string())


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An earlier occurrence starts in an earlier document or earlier in the same one, may overlap,
    and is determined from the original input. Adds `n_bytes`, the removed `spans` and the exact
    `kept_bytes`. `text` becomes the retained text, minus any character split by a span boundary.

    Null and short texts are unchanged, and duplicate rows do not count as repeats of each other.
    Other columns are preserved. `hot_key_threshold` only affects how the work is distributed.
    """
    spans = F.col("spans")
    text_bytes = sanitized_text().cast("binary")
    has_repeats = F.size(spans) > 0
    udf_args = F.when(has_repeats, F.col("text")), spans
    retained_text = F.arrow_udf(_remove_spans_as_text, "string")(*udf_args)
    retained_bytes = F.arrow_udf(_remove_spans_as_bytes, "binary")(*udf_args)
    output_columns = {
        "text": F.when(has_repeats, retained_text).otherwise(F.col("text")),
        "n_bytes": F.octet_length(text_bytes).cast("long"),
        "spans": F.coalesce(spans, F.array()),
        "kept_bytes": F.when(has_repeats, retained_bytes).otherwise(text_bytes),
    }
    return join_document_results(
        documents,
        find_repeated_spans(documents, min_bytes, hot_key_threshold),
        output_columns,
    )
