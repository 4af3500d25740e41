"""Small relational helpers that the DataFrame API lacks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.session import shuffle_partitions

COPIES_PER_CHUNK = 10_000

# Maximum average row count for tasks that sort or fit a model, regardless of table size.
ROWS_PER_TASK_SETTING = "spark.coldlane.rowsPerTask"
ROWS_PER_TASK = 250_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `row_count`, a rough upper bound.

    Spark sizes partitions by compressed bytes. This can give one task millions of narrow rows,
    which use far more memory once they are hashed, sorted or converted to features.
    """
    spark = df.sparkSession
    num_tasks = row_count / int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
    )
    if num_tasks <= 1:
        return df.repartition(*keys)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer inlines a regular column's expression into every filter on it, which would
    parse a document several times. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _null_safe_filter_join(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *(F.col(name).alias(f"other_{name}") for name in key_cols)
    )
    return df.join(
        other_keys, [F.equal_null(name, f"other_{name}") for name in key_cols], how
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows of `df` with a match in `other` on `key_cols`, using null-safe equality."""
    return _null_safe_filter_join(df, other, key_cols, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows of `df` with no match in `other` on `key_cols`, using null-safe equality."""
    return _null_safe_filter_join(df, other, key_cols, "left_anti")


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row `times` times, numbering the copies from 1 in `copy_no`.

    Copies are generated in chunks, so a row with billions of copies is spread across tasks.
    """
    chunk_start = F.col("first_copy")
    chunk_end = F.least(chunk_start + (COPIES_PER_CHUNK - 1), times)
    return (
        df.where(times > 0)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), times, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "first_copy")
        .withColumn("copy_no", F.explode(F.sequence(chunk_start, chunk_end)))
        .drop("first_copy")
    )
