"""Storage for a corpus as a single stream of token ids in grammar-compressed shards.

A store is a directory with two Parquet tables:

- `shards`: one row per shard, with its document ids, document lengths and `Grammar`. Each grammar
  array is serialized as a one-byte width header followed by little-endian integers. The shards
  written by one task form a `part` of the stream, and `offset` is relative to that part.
- `index`: the `start` of each part in the stream. It is written last and marks the store complete.

Documents never span shards. Only a document of over a million tokens needs multiple grammars.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.llm.arrays import to_binary_array, lengths_to_offsets
from coldlane.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    doc_id,
    document_key,
    limit_arrow_batch_size,
    map_texts,
    sanitized_text,
    with_prefix_sum,
)
from coldlane.llm.grammar import MAX_TOKENS, Grammar, compress, expand
from coldlane.llm.vocabulary import document_encoder

SHARD_TOKENS = 1 << 18

_GRAMMAR_SCHEMA = f"struct<{', '.join(f'{name}: binary' for name in Grammar._fields)}>"
_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    f"grammar_tokens array<long>, grammars array<{_GRAMMAR_SCHEMA}>"
)
_TABLE_SCHEMAS = {
    "shards": f"part int, {_SHARD_SCHEMA}",
    "index": "part int, n_tokens long, start long",
}


def _to_bytes(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def _group_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Group (doc_id, token_ids) pairs into shards of at most `shard_tokens` tokens.

    A document that exceeds the limit gets its own shard.
    """
    shard, n_tokens = [], 0
    for document in documents:
        if shard and n_tokens + len(document[1]) > shard_tokens:
            yield shard
            shard, n_tokens = [], 0
        shard.append(document)
        n_tokens += len(document[1])
    if shard:
        yield shard


def _encode_shard(offset: int, documents: list[tuple]) -> pa.RecordBatch:
    doc_ids, sequences = zip(*documents)
    token_ids = np.concatenate(sequences)
    chunks = np.split(token_ids, range(MAX_TOKENS, len(token_ids), MAX_TOKENS))
    grammars = [
        dict(zip(Grammar._fields, map(_to_bytes, compress(chunk)))) for chunk in chunks
    ]
    grammar_type = pa.struct((name, pa.binary()) for name in Grammar._fields)
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [[*map(len, sequences)]],
            "grammar_tokens": [[*map(len, chunks)]],
            "grammars": pa.array([grammars], pa.list_(grammar_type)),
        }
    )


def _decode_shard_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Decode a shard's token ids in `[start, stop)`, which must contain at least one token."""
    spans = pairwise(lengths_to_offsets(shard["grammar_tokens"]))
    chunks = [
        expand(
            Grammar(*map(_from_bytes, serialized.values())),
            max(start - span_start, 0),
            stop - span_start,
        )
        for serialized, (span_start, span_stop) in zip(shard["grammars"], spans)
        if span_start < stop and start < span_stop
    ]
    return np.concatenate(chunks).astype("<u4")


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize and write all rows in ascending `doc_id` order, appending `end_id` to each.

    A null or empty text is stored as just `end_id`. Duplicate rows are kept, and rows with a null
    id sort last. Empty input produces an empty store. Other columns are dropped. An existing
    store is never overwritten.
    """
    create_encoder = document_encoder(tokenizer_path, end_id)

    def tokenize_documents(batches: Batches) -> Iterator[tuple]:
        encode = create_encoder()
        for batch in batches:
            token_ids, offsets = encode(batch["text"])
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )

    def build_shards(batches: Batches) -> Batches:
        offset = 0
        for shard in _group_into_shards(tokenize_documents(batches), shard_tokens):
            yield _encode_shard(offset, shard)
            offset += sum(len(token_ids) for _, token_ids in shard)

    # Duplicate rows can go in any order, so salt them with the input partition id to avoid skew.
    salt = F.spark_partition_id().alias("split")
    salted = documents.select(*document_key(), salt, doc_id(), sanitized_text())
    ordered = (
        salted.repartitionByRange(*DOCUMENT_KEY, "split")
        .sortWithinPartitions(*DOCUMENT_KEY)
        .drop(*DOCUMENT_KEY, "split")
    )
    shards = map_texts(ordered, build_shards, _SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    shards.write.parquet(f"{path}/shards", compression="zstd")
    shards_by_part = _read_table(documents.sparkSession, path, "shards").groupBy("part")
    part_sizes = shards_by_part.agg(F.sum("n_tokens").alias("n_tokens"))
    with_prefix_sum(part_sizes, ["part"], F.col("n_tokens"), "start").write.parquet(
        f"{path}/index"
    )


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")


def _read_shards_with_start(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add each one's `start` position in the stream, without a shuffle."""
    # Safe to broadcast: the index has at most one row per shuffle partition of the write job.
    part_starts = F.broadcast(_read_table(spark, path, "index").select("part", "start"))
    shards = _read_table(spark, path, "shards").join(part_starts, "part")
    return shards.withColumn("start", F.col("start") + F.col("offset"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and little-endian 32-bit `ids`."""

    def decode(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            offsets = lengths_to_offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        _decode_shard_range(shard, 0, offsets[-1]), offsets
                    ),
                }
            )

    shards = _read_shards_with_start(spark, path)
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)` as one row of `start` and `ids` per overlapping shard.

    Only overlapping shards are decoded, and within them only the symbols that cover the range.
    """

    def decode(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            slice_start = max(start, shard["start"])
            token_ids = _decode_shard_range(
                shard, slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": [token_ids.tobytes()]}
            )

    end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(end, F.lit(stop))
    part_bounds = (
        _read_table(spark, path, "index")
        .where(overlaps)
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    shards = _read_shards_with_start(spark, path).where(
        F.col("part").between(*part_bounds) & overlaps
    )
    return shards.mapInArrow(decode, "start long, ids binary")
