"""DataFrame helpers shared by the corpus operators."""

import json
import sys
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldlane.llm.arrays import block_slices
from coldlane.session import checkpoint, shuffle_partitions

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Batches = Iterator[pa.RecordBatch]

# Non-null columns that identify a document and define its sort order in the corpus.
DOCUMENT_KEY = ["doc_order", "text_hash"]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Derive the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [
        doc_order.alias(DOCUMENT_KEY[0]),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias(DOCUMENT_KEY[1]),
    ]


def _with_document_key(documents: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add `DOCUMENT_KEY` and `text`, aliasing the input columns to avoid name collisions.

    Returns the DataFrame and the aliases.
    """
    aliases = [f"carried_{i}" for i in range(len(documents.columns))]
    keyed_df = documents.select("*", *document_key(), F.make_valid_utf8("text"))
    return keyed_df.toDF(*aliases, *DOCUMENT_KEY, "text"), aliases


def join_document_results(
    documents: DataFrame, results_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Left-join per-document results and add or replace `columns`.

    The expressions may reference `text` and the columns of `results_df`, which must have at most
    one row per `DOCUMENT_KEY`.
    """
    keyed_df, aliases = _with_document_key(documents)
    existing_cols = [name.lower() for name in documents.columns]
    return keyed_df.join(results_df, DOCUMENT_KEY, "left").select(
        *(
            columns.get(name.lower(), F.col(alias)).alias(name)
            for name, alias in zip(documents.columns, aliases)
        ),
        *(
            expr.alias(name)
            for name, expr in columns.items()
            if name not in existing_cols
        ),
    )


def filter_by_keys(
    documents: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Keep rows whose `DOCUMENT_KEY` is in `keys_df`, deduplicating by key if `once` is set."""
    keyed_df, aliases = _with_document_key(documents)
    keyed_df = keyed_df.drop("text").join(keys_df, DOCUMENT_KEY, "semi")
    return (
        (keyed_df.dropDuplicates(DOCUMENT_KEY) if once else keyed_df)
        .select(*aliases)
        .toDF(*documents.columns)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: list, schema: str) -> Column:
    """Build an array literal, passing all elements to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), schema)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and let Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory from the worker's Arrow pool."""
    yield from results
    del results
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, limiting the amount of `text` in each batch."""

    def map_blocks(batches: Batches) -> Batches:
        blocks = (
            batch[block_slice]
            for batch in batches
            for block_slice in block_slices(pc.binary_length(batch["text"]).to_numpy())
        )
        return release_memory_after(func(blocks))

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_blocks, schema)


def with_prefix_sum(
    df: DataFrame, order_cols: list[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `amount` without moving all rows to a single partition."""
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *order_cols)
    checkpointed_df = checkpoint_and_cleanup(
        partitioned_df.withColumn("_part", F.spark_partition_id())
    )
    partition_totals = dict(
        checkpointed_df.groupBy("_part").agg(F.sum(amount)).collect()
    )
    offsets = [
        0,
        *accumulate(partition_totals.get(i, 0) for i in range(num_partitions)),
    ]
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        array_literal(offsets, "array<long>")[F.col("_part")]
        + F.sum(amount).over(window)
        - amount
    )
    return checkpointed_df.withColumn(output_col, prefix_sum).drop("_part")
