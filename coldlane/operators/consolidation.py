"""Raw table maintenance: merging, backfilling from logger exports, and compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlane.functions.clock import utc_date
from coldlane.functions.conversions import ISO_TIMESTAMP_OPTIONS
from coldlane.functions.numeric import all_not_null
from coldlane.functions.readings import VALUE_COLUMNS, KEY_COLUMNS
from coldlane.operators.rows import null_safe_semi_join, null_safe_anti_join
from coldlane.schemas import INTEGER, READINGS, schema
from coldlane.session import checkpoint
from coldlane.sources.files import ImportResult
from coldlane.sources.tables import (
    AppendTable,
    UpsertTable,
    cached,
    collect_distinct_days,
    new_batch_name,
    replace_table,
)

MERGED_READINGS = StructType(
    [*READINGS, *schema(raw_copies=INTEGER, live_copies=INTEGER)]
)


def merged_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of deduplicated readings with per-consumer occurrence counts."""
    return UpsertTable(spark, path, MERGED_READINGS, dated_by="timestamp")


def _upsert_consumer_readings(
    readings: DataFrame, is_live: bool, target: UpsertTable
) -> None:
    row_count = F.count("*")
    zero = F.lit(0).cast(INTEGER)
    deduplicated = readings.groupBy(*KEY_COLUMNS).agg(
        F.max(F.struct(*VALUE_COLUMNS)).alias("chosen"),
        (zero if is_live else row_count).alias("raw_copies"),
        (row_count if is_live else zero).alias("live_copies"),
    )
    incoming = deduplicated.select("*", "chosen.*").select(*MERGED_READINGS.names)

    def merge_with(existing: DataFrame) -> DataFrame:
        if existing.isEmpty():
            return incoming
        versions = existing.withColumn("is_new", F.lit(False)).unionByName(
            incoming.withColumn("is_new", F.lit(True))
        )
        live_priority, raw_priority = (
            F.struct(F.col(count_col) > 0, "is_new")
            for count_col in ("live_copies", "raw_copies")
        )
        return (
            versions.groupBy(*KEY_COLUMNS)
            .agg(
                F.max_by(F.struct(*VALUE_COLUMNS, "live_copies"), live_priority).alias(
                    "chosen"
                ),
                F.max_by("raw_copies", raw_priority).alias("raw_copies"),
            )
            .select("*", "chosen.*")
        )

    target.upsert(incoming.select(*KEY_COLUMNS), merge_with, new_batch_name())


def merge_raw_tables(raw: DataFrame, live: DataFrame, target: UpsertTable) -> None:
    """Upsert the raw readings and then the live readings into `target`, deduplicated by key.

    The live table contains corrections, so it takes precedence over the raw table. An incoming
    version replaces an existing one from the same source. Occurrence counts are overwritten
    rather than incremented, so the merge is idempotent.
    """
    _upsert_consumer_readings(raw, False, target)
    _upsert_consumer_readings(live, True, target)


def find_new_rows(
    candidates: DataFrame, existing: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the candidates with no null-safe match in `existing` on `join_keys`.

    `existing` is much larger, so it is first reduced with a semi join. This avoids shuffling it
    when there are few candidates.
    """
    matched_keys = null_safe_semi_join(
        existing.select(*join_keys), candidates, join_keys
    ).distinct()
    return null_safe_anti_join(candidates, matched_keys, join_keys)


def backfill(
    exports: ImportResult, target: AppendTable, quarantine_path: str
) -> DataFrame:
    """Insert exported readings missing from `target` and return them with their source file name.

    Conflicts resolve to the most recently modified file, and existing rows are never updated.
    Records that are malformed or have null keys overwrite the table at `quarantine_path`.
    """
    has_key = all_not_null(*KEY_COLUMNS)
    with cached(exports.rows) as exported:
        null_key_rows = exported.where(~has_key).select(
            "file_name",
            F.to_json(F.struct(*READINGS.names), ISO_TIMESTAMP_OPTIONS),
            F.lit("no_identity"),
        )
        replace_table(exports.rejected.union(null_key_rows), quarantine_path)
        latest = (
            exported.where(has_key)
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.max(F.struct("modified_at", "file_name", *VALUE_COLUMNS)).alias(
                    "chosen"
                )
            )
            .select("*", "chosen.*")
            .select("file_name", *READINGS.names)
        )
        existing = target.read(collect_distinct_days(exported, utc_date("timestamp")))
        new_rows = checkpoint(find_new_rows(latest, existing, KEY_COLUMNS))
    target.append(new_rows, new_batch_name())
    return new_rows


def compact(readings: DataFrame, path: str) -> DataFrame:
    """Write a compacted copy of the readings in evenly sized files, sorted by container and time.

    Incremental ingestion scatters each container across thousands of small files, which makes
    map-side aggregation by container ineffective. The copy is clustered by container, so a
    filter on one container can skip nearly every file.
    """
    # The row number lets range partitioning split duplicates of one reading across files.
    numbered = readings.select(
        *READINGS.names, F.monotonically_increasing_id().alias("row_no")
    )
    partitioned = numbered.repartitionByRange(
        "container_id", "timestamp", "row_no"
    ).drop("row_no")
    return replace_table(
        partitioned.sortWithinPartitions("container_id", "timestamp"), path
    )
