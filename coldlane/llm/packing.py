"""Pack documents into fixed-length training sequences.

Documents are split into pieces that fit in a sequence. The packing plan uses only the histogram of
piece lengths, so its size does not depend on the corpus (see Krell et al., "Efficient sequence
packing without cross-contamination", 2021). Pieces are then assigned to slots by rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.llm.arrays import to_binary_array, lengths_to_offsets, parent_indices
from coldlane.llm.frames import (
    Batches,
    array_literal,
    doc_id,
    map_texts,
    checkpoint_and_cleanup,
    sanitized_text,
)
from coldlane.llm.vocabulary import document_encoder

SEQUENCE_LENGTH = 2048

# Same-length pieces are ranked in slices of about this size, or sqrt(piece count) if larger.
PIECES_PER_SLICE = 512

# The contents of a sequence as (length, piece count) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split it only where it exceeds `sequence_length`.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers).
    A null or empty text yields one piece containing only `end_id`. Every row is processed,
    including duplicates and rows with a null id. Other columns are dropped.
    """
    create_encoder = document_encoder(tokenizer_path, end_id)

    def encode_and_split(batches: Batches) -> Batches:
        encode = create_encoder()
        for batch in batches:
            ids, offsets = encode(batch["text"])
            doc_tokens = np.diff(offsets)
            first_piece = lengths_to_offsets(-(-doc_tokens // sequence_length))
            row_indices = parent_indices(first_piece)
            start = (
                np.arange(len(row_indices)) - first_piece[row_indices]
            ) * sequence_length
            boundaries = np.append(offsets[row_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start,
                    "length": np.diff(boundaries),
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": to_binary_array(ids.astype("<u4"), boundaries),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        documents.select(doc_id(), sanitized_text()), encode_and_split, schema
    )


def _extend_pattern(pattern: Pattern, length: int, n_pieces: int) -> Pattern:
    if pattern and pattern[-1][0] == length:
        return (*pattern[:-1], (length, pattern[-1][1] + n_pieces))
    return (*pattern, (length, n_pieces))


def plan_packs(
    histogram: Mapping[int, int], sequence_length: int
) -> list[tuple[Pattern, int]]:
    """Return the number of sequences to build per pattern, given a histogram of piece lengths.

    Pieces are placed longest first into the least-filled packs. New packs are opened only when
    no existing pack has room, and take as many pieces of that length as fit.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0][0] + length <= sequence_length:
            used_tokens, pattern, count = heappop(packs)
            n_assigned = min(count, remaining)
            heappush(
                packs,
                (used_tokens + length, _extend_pattern(pattern, length, 1), n_assigned),
            )
            if n_assigned < count:
                heappush(packs, (used_tokens, pattern, count - n_assigned))
            remaining -= n_assigned
        max_pieces = sequence_length // length
        for n_pieces, count in (
            (max_pieces, remaining // max_pieces),
            (remaining % max_pieces, 1),
        ):
            if n_pieces and count:
                heappush(packs, (n_pieces * length, ((length, n_pieces),), count))
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _iter_slots(plan: list[tuple[Pattern, int]]) -> Iterator[dict[str, int]]:
    """Yield the rank range and target position for each piece length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, n_pieces in pattern:
            yield {
                "slot_length": length,
                "from_rank": next_rank[length],
                "to_rank": next_rank[length] + n_pieces * count,
                "per_sequence": n_pieces,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += n_pieces * count
            offset += n_pieces * length
        first_sequence += count


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], sequence_length: int
) -> DataFrame:
    """Rank the pieces of each length from 0, in an order that depends only on their content.

    Running counts are computed within each slice of a length and then across slices. Identical
    pieces share a slice, so they are pre-aggregated to one count per input partition (`split`)
    and ranked in partition order.
    """

    def preceding_count(partition_cols: list[str], order_cols: list[str]) -> Column:
        return F.sum("count").over(
            Window.partitionBy(partition_cols).orderBy(order_cols)
        ) - F.col("count")

    totals = (histogram.get(length, 0) for length in range(sequence_length + 1))
    slice_counts = [
        min(total // PIECES_PER_SLICE, isqrt(total)) + 1 for total in totals
    ]
    slice_id = F.pmod(
        "draw", array_literal(slice_counts, "array<long>")[F.col("length").cast("int")]
    )
    duplicate_keys = ["length", "draw", "split"]
    slice_keys = ["length", "slice"]
    sliced = pieces.withColumn("slice", slice_id)
    slice_sizes = sliced.groupBy(slice_keys).count()
    slice_offsets = slice_sizes.select(
        *slice_keys, preceding_count(["length"], ["slice"]).alias("base")
    )
    start_rank = (F.col("base") + preceding_count(slice_keys, ["draw", "split"])).alias(
        "first"
    )
    start_ranks = (
        sliced.groupBy(*duplicate_keys, "slice")
        .count()
        .join(slice_offsets, slice_keys)
        .select(*duplicate_keys, start_rank)
    )
    row_number = F.row_number().over(
        Window.partitionBy(duplicate_keys).orderBy("split")
    )
    return pieces.join(start_ranks, duplicate_keys).withColumn(
        "rank", F.col("first") + row_number - 1
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, both zero-based and without gaps.

    Only `length` is required, and it must be between 1 and `sequence_length`. Existing
    `sequence_id` and `offset` columns are replaced, and all others are preserved. Duplicate
    pieces each get their own position.
    """
    pieces = pieces.drop("sequence_id", "offset")
    wrapped = pieces.select(F.struct("*").alias("piece"), F.col("length").cast("long"))
    ranking_columns = {"draw": F.xxhash64("piece"), "split": F.spark_partition_id()}
    checkpointed = checkpoint_and_cleanup(wrapped.withColumns(ranking_columns))
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {sequence_length} tokens"
        )
    # Each length adds at most three patterns, each with fewer than sqrt(2 * sequence_length)
    # distinct lengths, so 2,048-token sequences need fewer than 400,000 slots for any corpus.
    column_names = (
        "slot_length from_rank to_rank per_sequence first_sequence first_offset".split()
    )
    slot_table = pa.Table.from_pylist(
        list(_iter_slots(plan_packs(histogram, sequence_length))),
        pa.schema((name, pa.int64()) for name in column_names),
    )
    slots = F.broadcast(pieces.sparkSession.createDataFrame(slot_table))
    rank = F.col("rank")
    length = F.col("length")
    per_sequence = F.col("per_sequence")
    join_condition = (
        (length == slots.slot_length)
        & (rank >= slots.from_rank)
        & (rank < slots.to_rank)
    )
    rank_in_slot = rank - F.col("from_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, per_sequence
    )
    offset = F.col("first_offset") + rank_in_slot % per_sequence * length
    assigned = _rank_within_length(checkpointed, histogram, sequence_length).join(
        slots, join_condition
    )
    return assigned.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `n_tokens`, piece `offsets` and `ids`.

    A sequence is padded to `sequence_length` unless its token count is exactly a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    n_tokens = F.col("n_tokens")
    pad_length = F.when(
        F.bit_count(n_tokens) > 1, sequence_length - n_tokens
    ).otherwise(0)
    padding = F.repeat(
        F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int")
    )
    content = F.array_join(F.transform("parts.ids", lambda ids: F.hex(ids)), "")
    ids = F.unhex(F.concat(content, padding)).alias("ids")
    return sequences.select(
        "sequence_id", n_tokens, F.col("parts.offset").alias("offsets"), ids
    )
