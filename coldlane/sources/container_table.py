"""A table keyed by container, with upsert cost roughly proportional to the batch size."""

import json
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlane.operators.rows import null_safe_semi_join, null_safe_anti_join
from coldlane.schemas import FLAG, INTEGER, schema
from coldlane.sources.paths import SharedPath
from coldlane.sources.tables import Replacement, cached, empty_dataframe, split_batch

# Number of buckets for a new table. Aim for about one million containers per bucket.
BUCKETS_SETTING = "spark.coldlane.tableBuckets"
BUCKETS = 16

_KEY = ["container_id"]
_METADATA_SCHEMA = schema(removed=FLAG, version=INTEGER, bucket=INTEGER, slot=INTEGER)


@dataclass
class _Commit:
    """Commit metadata: the active slots per bucket and the last applied batch per series."""

    slots: list[list[int]]
    version: int = 0
    applied: dict[str, int] = field(default_factory=dict)

    def has(self, batch_id: str) -> bool:
        series, batch_number = split_batch(batch_id)
        return batch_number <= self.applied.get(series, -1)

    def free_slot(self, bucket: int) -> int:
        return min(set(range(len(self.slots[bucket]) + 1)) - set(self.slots[bucket]))


@dataclass(frozen=True)
class ContainerTable:
    """A merge-on-read table, hash-bucketed by container ID.

    An upsert reads only the affected buckets, writes the changed containers as a delta to a free
    slot in each bucket, and commits with a single marker file. A bucket that reaches `max_deltas`
    is compacted into one slot. The files also contain stale row versions, so always read the
    table through this class.
    """

    spark: SparkSession
    path: str
    columns: StructType
    max_deltas: int = 16

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the containers in `keys`."""
        commit = self._last_commit()
        if keys is None:
            return self._current(self._scan(commit, list(range(len(commit.slots)))))
        return self._current(
            null_safe_semi_join(
                self._scan(commit, self._buckets(commit, keys)), keys, _KEY
            )
        )

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has already been applied."""
        return self._last_commit().has(batch_id)

    def upsert(
        self, keys: DataFrame, replace_fn: Replacement, batch_id: str | None
    ) -> None:
        """Replace the rows of the containers in `keys` with `replace_fn(existing_rows)`.

        `replace_fn` may only return rows for those containers. The upsert is skipped if
        `batch_id` is given and has already been applied.
        """
        commit = self._last_commit()
        if batch_id and commit.has(batch_id):
            return
        with cached(keys.select(*_KEY).distinct()) as changed_keys:
            affected_buckets = self._buckets(commit, changed_keys)
            if not affected_buckets:
                return
            buckets_to_compact = [
                bucket
                for bucket in affected_buckets
                if len(commit.slots[bucket]) > self.max_deltas
            ]
            existing = self._current(
                null_safe_semi_join(
                    self._scan(commit, affected_buckets), changed_keys, _KEY
                )
            )
            compacted = self._current(
                null_safe_anti_join(
                    self._scan(commit, buckets_to_compact), changed_keys, _KEY
                )
            )
            self._write(
                commit,
                replace_fn(existing).select(*existing.columns).union(compacted),
                changed_keys,
            )
        for bucket in affected_buckets:
            retained_slots = (
                [] if bucket in buckets_to_compact else commit.slots[bucket]
            )
            commit.slots[bucket] = [*retained_slots, commit.free_slot(bucket)]
        commit.version += 1
        commit.applied.update([split_batch(batch_id)] if batch_id else [])
        self._marker(commit.version).write(json.dumps(asdict(commit)))

    def _write(self, commit: _Commit, df: DataFrame, changed_keys: DataFrame) -> None:
        """Write `df` to free slots, with tombstones for changed containers that have no rows."""
        tombstones = changed_keys.withColumn("removed", F.lit(True))
        combined = df.withColumn("removed", F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        combined = combined.withColumn("bucket", self._bucket(commit)).repartition(
            "bucket"
        )
        is_deleted = F.min("removed").over(Window.partitionBy("bucket", *_KEY))
        free_slots = F.lit([*map(commit.free_slot, range(len(commit.slots)))])
        delta = (
            combined.withColumn("is_gone", is_deleted)
            .where("removed = is_gone")
            .drop("is_gone")
        )
        metadata = {
            "version": F.lit(commit.version + 1).cast(INTEGER),
            "slot": free_slots[F.col("bucket")],
        }
        writer = delta.withColumns(metadata).write.partitionBy("bucket", "slot")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _marker(self, version: int) -> SharedPath:
        """Return the commit marker path for `version`.

        Commits alternate between two files, so one stays intact if a write is interrupted.
        """
        return SharedPath(self.spark, f"{self.path}/_commit-{version % 2}")

    def _last_commit(self) -> _Commit:
        commits = []
        for marker in map(self._marker, (0, 1)):
            with suppress(json.JSONDecodeError):
                commits += (
                    [_Commit(**json.loads(marker.read()))] if marker.exists() else []
                )
        if commits:
            return max(commits, key=lambda commit: commit.version)
        SharedPath(self.spark, self.path).require_only("bucket=")
        return _Commit(
            [[] for _ in range(int(self.spark.conf.get(BUCKETS_SETTING, str(BUCKETS))))]
        )

    @staticmethod
    def _bucket(commit: _Commit) -> Column:
        return F.pmod(F.xxhash64(*_KEY), F.lit(len(commit.slots))).cast("int")

    def _buckets(self, commit: _Commit, keys: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in keys.select(self._bucket(commit)).distinct().collect()
        ]

    def _scan(self, commit: _Commit, buckets: list[int]) -> DataFrame:
        storage_schema = StructType([*self.columns, *_METADATA_SCHEMA])
        paths = [
            f"{self.path}/bucket={bucket}/slot={slot}"
            for bucket in buckets
            for slot in commit.slots[bucket]
        ]
        if not paths:
            return empty_dataframe(self.spark, storage_schema)
        return (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        versioned = df.withColumn(
            "newest", F.max("version").over(Window.partitionBy(*_KEY))
        )
        return versioned.where("version = newest AND NOT removed").select(
            *self.columns.names
        )
