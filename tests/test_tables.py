"""Test that table writes apply each batch exactly once, wherever a job is interrupted."""

import shutil
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coldlane import schemas
from coldlane.operators import consolidation
from coldlane.plans import jobs
from coldlane.session import shared_folder
from coldlane.sources import files
from coldlane.sources.container_table import ContainerTable
from coldlane.sources.dataset import Dataset, read_readings
from coldlane.sources.paths import SharedPath
from coldlane.sources.tables import (
    UpsertTable,
    filter_by_days,
    raw_table,
    replace_table,
)
from tests.builders import reading, row, table
from tests.compare import assert_same_rows, tuples

COUNTS_SCHEMA = schemas.schema(
    key=schemas.TEXT, seen=schemas.DATE, count=schemas.INTEGER
)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def counts(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, dated_by="seen")


def add(counts, batch_id, *rows):
    new_df = table(
        counts.spark, [row(COUNTS_SCHEMA, *values) for values in rows], COUNTS_SCHEMA
    )
    aggs = F.max("seen").alias("seen"), F.sum("count").alias("count")
    counts.upsert(
        new_df.select("key"),
        lambda df: df.union(new_df).groupBy("key").agg(*aggs),
        batch_id,
    )


def crash_at_rename(monkeypatch, fail_on_call, action):
    """Run `action`, simulating a crash just before rename number `fail_on_call` (1-based)."""
    original_rename, calls = SharedPath.rename, []

    def failing_rename(source, target):
        calls.append(source)
        if len(calls) == fail_on_call:
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename", failing_rename)
        action()


def test_append_is_idempotent_even_without_batch_marker(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path))
    rows = [reading(), reading(hours=30), reading(timestamp=None)]
    for batch_id in ("first", "second", "second"):
        raw.append(table(spark, rows), batch_id)
    (tmp_path / "_applied" / "second").unlink()
    raw.append(table(spark, rows), "second")
    assert_same_rows(read_readings(spark, str(tmp_path)), rows * 2)
    assert_same_rows(raw.read({"2024-03-02", None}), rows[1:] * 2)


def test_writes_reject_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(table(spark, [reading()]), str(tmp_path))
    with pytest.raises(FileExistsError, match="notes.txt"):
        raw_table(spark, str(tmp_path)).append(table(spark, [reading()]), "first")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_in_place_compaction_preserves_rows(spark, tmp_path):
    path = f"{tmp_path}/raw table"
    stored_df = replace_table(table(spark, [reading()]), path)
    assert_same_rows(consolidation.compact(stored_df, path), [reading()])


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped by the test"):
        replace_table(
            spark.range(9).where("id < 8 OR raise_error('stopped by the test')"), path
        )
    assert tuples(spark.read.parquet(path)) == [(0,), (1,), (2,)]
    assert tuples(replace_table(spark.range(1), path)) == [(0,)]


@pytest.mark.parametrize("rename", [1, 2])
def test_replace_can_be_retried_after_interrupted_swap(
    spark, tmp_path, monkeypatch, rename
):
    path = f"{tmp_path}/numbers"
    replace_table(spark.range(3), path)
    crash_at_rename(monkeypatch, rename, lambda: replace_table(spark.range(2), path))
    assert tuples(replace_table(spark.range(1), path)) == [(0,)]
    (backup_path,) = tmp_path.glob(".numbers.editions/*/replaced")
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_failed_replace_after_interrupted_swap_preserves_previous_version(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/numbers"
    replace_table(spark.range(3), path)
    crash_at_rename(monkeypatch, 2, lambda: replace_table(spark.range(2), path))
    with pytest.raises(Exception, match="stopped by the test"):
        replace_table(
            spark.range(9).where("id < 8 OR raise_error('stopped by the test')"), path
        )
    assert tuples(spark.read.parquet(path)) == [(0,), (1,), (2,)]


def test_append_to_unpartitioned_table_does_not_rewrite_files(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/raw"
    rows = [reading(), reading(hours=30), reading(timestamp=None)]
    consolidation.compact(table(spark, rows), path)
    raw = raw_table(spark, path)
    original_files = set(tmp_path.glob("raw/part-*"))
    crash_at_rename(monkeypatch, 1, lambda: raw.append(table(spark, rows), "first"))
    for batch_id in ("second", "first", "second"):
        raw.append(table(spark, rows), batch_id)
    assert original_files < set(tmp_path.glob("raw/part-*"))
    assert_same_rows(spark.read.parquet(path), rows * 3)
    assert tuples(raw.scan({"2024-03-02"}), "batch") == [("",), ("first",), ("second",)]


def test_compaction_reduces_files_preserves_rows_and_is_resumable(
    spark, tmp_path, monkeypatch
):
    raw = raw_table(spark, str(tmp_path))
    rows = [reading(), reading(hours=30)]
    for batch_number in range(3):
        raw.append(table(spark, rows), f"stream.{batch_number}")
    crash_at_rename(monkeypatch, 2, raw.compact)
    for batch_number in (2, 3):
        raw.append(table(spark, rows), f"stream.{batch_number}")
    raw.compact("container_id")
    assert len(list(tmp_path.glob("day=*/*/*.parquet"))) == 2
    raw.append(table(spark, rows), "stream.4")
    assert_same_rows(read_readings(spark, str(tmp_path)), rows * 5)
    assert len(list(tmp_path.glob("_applied/stream/[0-9]*"))) == 1


def test_compaction_is_deferred_for_uncommitted_batch(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path))
    for batch_id in ("first", "second"):
        raw.append(table(spark, [reading()]), batch_id)
    (tmp_path / "_applied" / "second").unlink()
    raw.compact()
    raw.append(table(spark, [reading()]), "second")
    assert_same_rows(raw.read(), [reading()] * 2)


def test_filter_by_days_limits_predicate_size_for_many_noncontiguous_days(spark):
    rows = [reading(hours=24 * day) for day in range(10)]
    days = [str(date(2024, 3, 1) + timedelta(days=2 * i)) for i in range(3000)]
    filtered_df = filter_by_days(table(spark, rows), days)
    assert_same_rows(filtered_df, rows[::2])
    assert filtered_df._jdf.queryExecution().analyzed().toString().count(" OR ") < 20


def test_container_table_upsert_reads_and_writes_only_affected_data(spark, tmp_path):
    fleet_df = spark.range(1000).select(
        F.col("id").cast("string").alias("container_id"), "id"
    )
    target = ContainerTable(spark, str(tmp_path), fleet_df.schema)
    files_read = []
    target.upsert(fleet_df, lambda df: fleet_df, "first")
    files_before = set(tmp_path.glob("*/*/*.parquet"))
    key_df = fleet_df.where("id = 7")
    target.upsert(
        key_df,
        lambda df: files_read.extend(df.inputFiles()) or df.replace(7, -7),
        "second",
    )
    (delta_file,) = set(tmp_path.glob("*/*/*.parquet")) ^ files_before
    assert (len(files_read), spark.read.parquet(str(delta_file)).count()) == (1, 1)
    assert_same_rows(target.read(), fleet_df.replace(7, -7))


def test_container_table_compacts_deltas_and_recovers_from_partial_commit(
    spark, tmp_path
):
    schema = schemas.schema(container_id=schemas.TEXT, count=schemas.INTEGER)
    target = ContainerTable(spark, str(tmp_path), schema, max_deltas=1)
    fleet_ids = [None, *map(str, range(60))]

    def upsert_counts(batch_number, container_ids, increment):
        new_df = spark.createDataFrame(
            [(key, increment) for key in container_ids], schema
        )
        total = F.sum("count").alias("count")
        target.upsert(
            new_df,
            lambda df: df.union(new_df)
            .groupBy("container_id")
            .agg(total)
            .where("count > 0"),
            f"stream.{batch_number}",
        )

    upsert_counts(0, fleet_ids, 1)
    upsert_counts(1, ["1"], -1)
    for batch_number in (2, 3, 3, 4):
        upsert_counts(batch_number, [None, "2"], 1)
    SharedPath(spark, f"{tmp_path}/_commit-1").write('{"slots": [')
    upsert_counts(4, [None, "2"], 1)
    expected = dict.fromkeys(set(fleet_ids) - {"1"}, 1) | {None: 4, "2": 4}
    assert dict(tuples(target.read())) == expected and target.read().count() == len(
        expected
    )
    assert not list(tmp_path.glob("*/slot=3"))


def test_upsert_is_idempotent_and_skips_unaffected_partitions(counts, tmp_path):
    add(counts, "first", ("a", MONDAY, 1), (None, TUESDAY, 1))
    monday_files = set(tmp_path.glob(f"day={MONDAY}/*"))
    for batch_id in ("second", "third", "second"):
        add(counts, batch_id, (None, TUESDAY, 1))
    assert tuples(counts.read()) == [(None, TUESDAY, 3), ("a", MONDAY, 1)]
    assert monday_files and monday_files == set(tmp_path.glob(f"day={MONDAY}/*"))


def test_upsert_clears_partition_when_last_row_moves(counts):
    add(counts, "first", ("a", MONDAY, 1), ("b", None, 1))
    add(counts, "second", ("a", TUESDAY, 1), ("b", TUESDAY, 1))
    assert tuples(counts.read()) == [("a", TUESDAY, 2), ("b", TUESDAY, 2)]


@pytest.mark.parametrize("next_batch, total", [("second", 2), ("third", 3)])
def test_interrupted_partition_overwrite_loses_no_data(
    counts, tmp_path, monkeypatch, next_batch, total
):
    def delete_partition_and_crash(*_):
        shutil.rmtree(tmp_path / f"day={MONDAY}")
        raise InterruptedError

    add(counts, "first", ("a", MONDAY, 1), ("bystander", MONDAY, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "_replace_partitions", delete_partition_and_crash)
        add(counts, "second", ("a", MONDAY, 1))
    add(counts, next_batch, ("a", MONDAY, 1))
    assert tuples(counts.read()) == [("a", MONDAY, total), ("bystander", MONDAY, 1)]


def test_merge_is_idempotent_and_preserves_corrections(spark, tmp_path):
    merged = consolidation.merged_table(spark, str(tmp_path))
    raw_rows = [reading("A", reading_id="1")] * 2 + [
        reading("B", reading_id="1", timestamp=None)
    ]
    live_rows = [reading("A", reading_id="1", temperature=1), reading("C")]
    for live_batch in ([], live_rows, live_rows, []):
        consolidation.merge_raw_tables(
            table(spark, raw_rows), table(spark, live_batch), merged
        )
    assert tuples(
        merged.read(), "container_id", "temperature_c", "raw_copies", "live_copies"
    ) == [
        ("A", 1, 2, 1),
        ("B", 2, 1, 0),
        ("C", 2, 0, 1),
    ]


def test_merge_upserts_raw_rows_before_live_rows(spark, tmp_path, monkeypatch):
    original_upsert = UpsertTable.upsert
    snapshots = []

    def spy_upsert(target, *args):
        original_upsert(target, *args)
        snapshots.append(tuples(target.read(), "temperature_c"))

    monkeypatch.setattr(UpsertTable, "upsert", spy_upsert)
    raw_df, live_df = (
        table(spark, [reading(temperature=degrees)]) for degrees in (2, 1)
    )
    consolidation.merge_raw_tables(
        raw_df, live_df, consolidation.merged_table(spark, str(tmp_path))
    )
    assert snapshots == [[(2,)], [(1,)]]


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    raw = raw_table(spark, f"{tmp_path}/raw")
    raw.load_history(dataset.readings)
    exported_df = files.import_readings(
        files.split_records(dataset.table("export_files"))
    )
    inserted_df = consolidation.backfill(exported_df, raw, f"{tmp_path}/aside")
    assert consolidation.backfill(exported_df, raw, f"{tmp_path}/aside").isEmpty()
    assert_same_rows(raw.read(), dataset.readings.union(inserted_df.drop("file_name")))
    assert ("no_identity",) in tuples(spark.read.parquet(f"{tmp_path}/aside"), "reason")


def test_rerunning_jobs_overwrites_output_tables(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    for _ in range(2):
        quarantined_df = jobs.quarantine(dataset.readings, str(tmp_path))
        jobs.build_models(dataset.readings, dataset.prices, str(tmp_path))
    valid_df = read_readings(spark, f"{tmp_path}/passing_readings.parquet")
    assert_same_rows(valid_df.union(quarantined_df.drop("reasons")), dataset.readings)
    total = spark.sql("SELECT sum(total_readings) FROM mart_commodity_summary").first()[
        0
    ]
    assert total == dataset.readings.count()


def test_data_tests_publish_violations(spark, tmp_path):
    assert jobs.run_data_tests(table(spark, [reading()]), str(tmp_path)).passed
    invalid_df = table(spark, [reading(), reading(timestamp=None)])
    assert not jobs.run_data_tests(invalid_df, str(tmp_path)).passed
    assert tuples(spark.table("unique_reading_id")) == [("A-0.0", 2)]
    assert spark.table("not_null_timestamp").count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
