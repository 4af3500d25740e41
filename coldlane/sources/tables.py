"""Parquet tables with idempotent writes, so a job can be interrupted at any point and rerun.

`replace_table` overwrites a table. `AppendTable` and `UpsertTable` take named batches and apply
each exactly once. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar, Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlane.functions.clock import utc_date
from coldlane.functions.numeric import column
from coldlane.operators.rows import null_safe_semi_join, null_safe_anti_join
from coldlane.schemas import DATE, READINGS, TEXT, schema
from coldlane.sources.paths import SharedPath

DAY = "day"
BATCH = "batch"

# Batch names for a table's initial backfill and for its compacted data.
HISTORY_BATCH = "history"
COMPACTED_BATCH = "compacted"

# Table subdirectories hidden from readers: commit markers, staged data and replaced files.
_APPLIED = "_applied"
_STAGED = "_upsert/staged"
_APPENDING = "_appending"
_COMPACTING = "_compacting"
_REPLACED = "_replaced"

_ALL_FILES = {"recursiveFileLookup": "true"}

# Maximum number of time ranges pushed down to a scan, however many days are requested.
_MAX_PUSHDOWN_RANGES = 16

Days = Collection[str | None]
Replacement = Callable[[DataFrame], DataFrame]


def _roll_back_interrupted_swap(
    spark: SparkSession, versions_dir: str, target: SharedPath
) -> None:
    """Restore the previous version if a job stopped after archiving it but before publishing."""
    for run_id in SharedPath(spark, versions_dir).names():
        if {"new", "replaced"} <= set(
            SharedPath(spark, f"{versions_dir}/{run_id}").names()
        ):
            SharedPath(spark, f"{versions_dir}/{run_id}/replaced").rename(target)
            return


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the output directory for a new version of `path`; fail if `path` has unrelated files.

    An existing version stays readable until the new one is fully staged. It is then archived in
    the hidden sibling directory `.<name>.editions`, which the table's owner must clean up.
    """
    target = SharedPath(spark, path)
    parent, slash, name = path.rstrip("/").rpartition("/")
    versions_dir = f"{parent}{slash}.{name}.editions"
    if not target.exists():
        _roll_back_interrupted_swap(spark, versions_dir, target)
    if not target.exists():
        yield path
        return
    target.require_only("part-")
    run_dir = f"{versions_dir}/{new_batch_name()}"
    yield f"{run_dir}/new"
    target.rename(SharedPath(spark, f"{run_dir}/replaced"))
    SharedPath(spark, f"{run_dir}/new").rename(target)
    spark.catalog.refreshByPath(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored table."""
    with new_edition(df.sparkSession, path) as output_dir:
        df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_table(
    spark: SparkSession, name: str, path: str, columns: StructType
) -> DataFrame:
    """Register the Parquet files under `path`, recursively, as an external table in the catalog."""
    catalog = spark.catalog
    location = SharedPath(spark, path).absolute()
    description = f"The files in {location}"
    if not catalog.tableExists(name):
        catalog.createTable(
            name, location, "parquet", columns, description, **_ALL_FILES
        )
    elif catalog.getTable(name).description != description:
        raise FileExistsError(f"{name} already names another table in the catalog")
    catalog.refreshTable(name)
    return spark.table(name)


def materialize(
    df: DataFrame,
    name: str,
    kind: Literal["view", "table"],
    folder: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Expose `df` to SQL as `name`, either as a view or as a table rebuilt in `folder`.

    The name is session-scoped. If `database` is set, a table is also registered there permanently.
    """
    if kind == "table":
        if folder is None:
            raise ValueError(f"table {name} needs a folder to be stored in")
        path = f"{folder}/{name}.parquet"
        df = replace_table(df, path)
        if database:
            register_table(df.sparkSession, f"{database}.{name}", path, df.schema)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def empty_dataframe(spark: SparkSession, columns: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], columns).where(F.lit(False))


def new_batch_name() -> str:
    """Generate a unique batch name."""
    return str(uuid.uuid4())


def split_batch(batch: str) -> tuple[str, int]:
    """Parse `<stream>.<number>` into `(stream, number)`; any other name gives `(batch, 0)`."""
    stream_id, _, number = batch.rpartition(".")
    return (stream_id, int(number)) if stream_id and number.isdigit() else (batch, 0)


@dataclass(frozen=True)
class AppliedBatches:
    """Tracks committed batches. A stream commits in order, so one marker per stream is enough."""

    spark: SparkSession
    folder: str

    def __contains__(self, batch: str) -> bool:
        stream_id, number = split_batch(batch)
        if stream_id == batch:
            return self._marker(batch).exists()
        return any(number <= int(latest) for latest in self._marker(stream_id).names())

    def add(self, batch: str) -> None:
        """Mark a batch as committed. A stream's marker is advanced with an atomic rename."""
        stream_id, number = split_batch(batch)
        if stream_id == batch:
            self._marker(batch).write()
        elif not (markers := self._marker(stream_id).names()):
            self._marker(f"{stream_id}/{number}").write()
        elif batch not in self:
            self._marker(f"{stream_id}/{markers[0]}").rename(
                self._marker(f"{stream_id}/{number}")
            )

    def _marker(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{name}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_distinct_days(df: DataFrame, day: Column | str) -> set[str | None]:
    """Collect the distinct days in `df`. Even with faulty clocks there are at most 3.7 million.

    Days are returned as strings because a faulty clock can give a year outside Python's date range.
    """
    return {row[0] for row in df.select(column(day).cast(TEXT)).distinct().collect()}


def _time_ranges(days: list[str]) -> Iterator[str]:
    """Yield a bounded set of `timestamp` predicates covering `days`, split at the largest gaps."""
    days = sorted(days, key=np.datetime64)
    gaps = np.diff(np.array(days, "datetime64[D]")).astype(int)
    splits = sorted(
        i + 1 for i in np.argsort(-gaps)[: _MAX_PUSHDOWN_RANGES - 1] if gaps[i] > 1
    )
    for day_range in np.split(days, splits) if days else ():
        # Predicate pushdown uses the hybrid Julian calendar, which skips ten days of October 1582.
        first = "1582-09-15" if day_range[0].startswith("1582-10") else day_range[0]
        last = "1582-11-15" if day_range[-1].startswith("1582-10") else day_range[-1]
        start = f"TIMESTAMP '{first} 00:00:00Z'"
        end = f"TIMESTAMP '{last} 23:59:59.999999Z'"
        yield f"timestamp >= {start} AND timestamp <= {end}"


def filter_by_days(df: DataFrame, days: Days) -> DataFrame:
    """Filter `df` to the given UTC days using a predicate that is pushed down to the scan.

    Prunes by the `day` partition column if present, and otherwise by timestamp statistics.
    """
    non_null_days = [day for day in days if day]
    include_null = None in days
    if DAY not in df.columns:
        prefilter = " OR ".join(
            [*_time_ranges(non_null_days), f"{include_null} AND timestamp IS NULL"]
        )
        return filter_by_days(
            df.where(prefilter).withColumn(DAY, utc_date("timestamp")), days
        ).drop(DAY)
    date_literals = ", ".join(f"DATE '{day}'" for day in non_null_days) or "NULL"
    return df.where(f"{DAY} IN ({date_literals}) OR {include_null} AND {DAY} IS NULL")


def _partition_folder(day: str | None) -> str:
    return f"{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"


@dataclass(frozen=True)
class _DailyTable:
    """A table partitioned by the UTC day of the date or timestamp column `dated_by`."""

    spark: SparkSession
    path: str
    columns: StructType
    dated_by: str

    partitions: ClassVar[StructType] = schema(**{DAY: DATE})

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, optionally limited to `days`. A table that was never written is empty."""
        return self.scan(days).select(*self.columns.names)

    def scan(self, days: Days | None = None) -> DataFrame:
        """Like `read`, but include the partition columns. Skips file listing for other days."""
        if days is None:
            return self._scan_folders([""] if self._inside("").exists() else [])
        return self._scan_folders(
            set(map(_partition_folder, days)) & set(self._inside("").names())
        )

    @property
    def _layout(self) -> StructType:
        return StructType([*self.columns, *self.partitions])

    @property
    def _applied(self) -> AppliedBatches:
        return AppliedBatches(self.spark, f"{self.path}/{_APPLIED}")

    def _inside(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{relative_path}")

    def _scan_folders(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self._layout)
        reader = self.spark.read.schema(self._layout).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _day(self) -> Column:
        is_date = self.columns[self.dated_by].dataType == DATE
        return F.col(self.dated_by) if is_date else utc_date(self.dated_by)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns.names, self._day().alias(DAY))

    def _replace_partitions(self, df: DataFrame) -> None:
        # Reject unpartitioned tables: Spark would ignore their files once day partitions exist.
        SharedPath(self.spark, self.path).require_only(f"{DAY}=")
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        writer = df.hint("rebalance", DAY).write.partitionBy(*self.partitions.names)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


class AppendTable(_DailyTable):
    """An append-only table. Each batch has its own partitions, so retries are idempotent.

    An existing unpartitioned Parquet directory is used as is, with separate files per batch. It
    stays unpartitioned so that external readers see both existing and new rows.
    """

    partitions = schema(**{DAY: DATE, BATCH: TEXT})

    def scan(self, days: Days | None = None) -> DataFrame:
        if not self._is_flat():
            return super().scan(days)
        batch = F.regexp_extract("_metadata.file_name", f"[.]{BATCH}-(.*)[.]parquet", 1)
        df = (
            self.spark.read.schema(self.columns)
            .parquet(self.path)
            .withColumn(BATCH, batch)
        )
        df = df if days is None else filter_by_days(df, days)
        return df.withColumn(DAY, self._day()).select(*self._layout.names)

    def append(self, df: DataFrame, batch: str) -> None:
        """Append `df` unless `batch` is already committed. A partial write is overwritten."""
        if self._is_flat():
            self._add_files(df, batch)
        elif batch not in self._applied:
            self._finish_compaction()
            self._replace_partitions(self._dated(df).withColumn(BATCH, F.lit(batch)))
            self._applied.add(batch)

    def load_history(self, df: DataFrame) -> None:
        """Backfill the table with historical rows. A no-op after the first successful call."""
        self.append(df, HISTORY_BATCH)

    def compact(
        self, *sort_cols: str, min_batches: int = 2, open_days: Days = ()
    ) -> None:
        """Compact each day partition with at least `min_batches` batches, sorting by `sort_cols`.

        Skips `open_days` and days with an uncommitted batch. Replaced files are archived in the
        hidden directory `_replaced`, which the table's owner must clean up.
        """
        self._finish_compaction()
        day_dirs = set(self._inside("").names(f"{DAY}=*")) - set(
            map(_partition_folder, open_days)
        )
        day_dirs = [
            day_dir for day_dir in day_dirs if self._can_compact(day_dir, min_batches)
        ]
        if not day_dirs:
            return
        df = self._scan_folders(day_dirs).withColumn(BATCH, F.lit(COMPACTED_BATCH))
        writer = (
            df.hint("rebalance", DAY).sortWithinPartitions(DAY, BATCH, *sort_cols).write
        )
        run_id = new_batch_name()
        writer.partitionBy(DAY, BATCH).parquet(f"{self.path}/{_COMPACTING}/{run_id}")
        self._applied.add(COMPACTED_BATCH)
        for day_dir in self._inside(f"{_COMPACTING}/{run_id}").names(f"{DAY}=*"):
            self._inside(day_dir).rename(
                self._inside(f"{_REPLACED}/{run_id}/{day_dir}")
            )
            self._inside(f"{_COMPACTING}/{run_id}/{day_dir}").rename(
                self._inside(day_dir)
            )
        self._finish_compaction()

    def _can_compact(self, day: str, min_batches: int) -> bool:
        batches = [
            name.partition("=")[2] for name in self._inside(day).names(f"{BATCH}=*")
        ]
        latest = {
            split_batch(batch)[0]: batch for batch in sorted(batches, key=split_batch)
        }
        return len(batches) >= min_batches and all(
            batch in self._applied for batch in latest.values()
        )

    def _finish_compaction(self) -> None:
        """Publish any compacted partition whose swap was interrupted, then archive leftovers."""
        for run_id in self._inside(_COMPACTING).names():
            staging_dir = self._inside(f"{_COMPACTING}/{run_id}")
            for day_dir in set(staging_dir.names(f"{DAY}=*")) - set(
                self._inside("").names()
            ):
                self._inside(f"{_COMPACTING}/{run_id}/{day_dir}").rename(
                    self._inside(day_dir)
                )
            staging_dir.rename(self._inside(f"{_REPLACED}/{run_id}/unused"))

    def _is_flat(self) -> bool:
        return bool(self._inside("").names("[!_.]*.parquet"))

    def _add_files(self, df: DataFrame, batch: str) -> None:
        """Stage the entire batch before moving any of its files into the table."""
        if self._inside("").is_file():
            raise FileExistsError(
                f"{self.path} is a single file; a growing table needs a folder"
            )
        self._inside("").require_only(suffix=".parquet")
        self._move_in_staged()
        if batch not in self._applied:
            writer = df.select(*self.columns.names).hint("rebalance").write
            writer.mode("overwrite").parquet(f"{self.path}/{_APPENDING}")
            self._inside(f"{_APPENDING}/_batch/{batch}").write()
            self._move_in_staged()

    def _move_in_staged(self) -> None:
        for batch in self._inside(f"{_APPENDING}/_batch").names():
            for name in self._inside(_APPENDING).names("part-*"):
                target = self._inside(
                    f"{name.removesuffix('.parquet')}.{BATCH}-{batch}.parquet"
                )
                self._inside(f"{_APPENDING}/{name}").rename(target)
            self._applied.add(batch)


class UpsertTable(_DailyTable):
    """A table that inserts, updates and deletes rows by rewriting the affected day partitions.

    Rewritten partitions are fully staged before the table is modified. If publishing is
    interrupted, the next upsert completes it first, so no rows are lost or duplicated.
    """

    def upsert(self, keys: DataFrame, merge_fn: Replacement, batch: str) -> None:
        """Replace the existing rows that match `keys` with `merge_fn(matched rows)`.

        The result of `merge_fn` may contain any subset of `keys`, but no other keys. A batch that
        is already committed is skipped.
        """
        self._publish_staged()
        if batch in self._applied:
            return
        if not self._inside(_APPLIED).exists():
            self._load_first(merge_fn, batch)
            return
        with cached(keys.distinct()) as changed_keys:
            # Counting also tells the planner whether the keys are small enough to broadcast.
            if changed_keys.count():
                self._stage(changed_keys, merge_fn, batch)
                self._publish_staged()

    def _load_first(self, merge_fn: Replacement, batch: str) -> None:
        """Write the first batch without staging, since there is no existing data to corrupt."""
        self._replace_partitions(
            self._dated(merge_fn(empty_dataframe(self.spark, self.columns)))
        )
        self._applied.add(batch)

    def _stage(self, keys: DataFrame, merge_fn: Replacement, batch: str) -> None:
        """Stage the new contents of the affected partitions, writing the batch marker last."""
        key_days = (
            collect_distinct_days(keys, self._day())
            if self.dated_by in keys.columns
            else None
        )
        matched = null_safe_semi_join(self.read(key_days), keys, keys.columns)
        with cached(self._dated(merge_fn(matched))) as merged:
            days = key_days or collect_distinct_days(
                merged.union(self._dated(matched)), DAY
            )
            unchanged = self._dated(
                null_safe_anti_join(self.read(days), keys, keys.columns)
            )
            merged.unionByName(unchanged).write.mode("overwrite").parquet(
                f"{self.path}/{_STAGED}"
            )
        self._inside(f"{_STAGED}/_days").write(" ".join(map(_partition_folder, days)))
        self._inside(f"{_STAGED}/_batch/{batch}").write()

    def _publish_staged(self) -> None:
        """Copy a fully staged batch into the table unless it is already committed."""
        for batch in self._inside(f"{_STAGED}/_batch").names():
            if batch in self._applied:
                continue
            staged_df = self.spark.read.schema(self._layout).parquet(
                f"{self.path}/{_STAGED}"
            )
            self._replace_partitions(staged_df)
            written_dirs = set(
                map(_partition_folder, collect_distinct_days(staged_df, DAY))
            )
            for stale_dir in (
                set(self._inside(f"{_STAGED}/_days").read().split()) - written_dirs
            ):
                empty_df = empty_dataframe(self.spark, self.columns)
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{stale_dir}")
            self._applied.add(batch)


def raw_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a raw readings table, which retains duplicates and rows with a null timestamp."""
    return AppendTable(spark, path, READINGS, dated_by="timestamp")
