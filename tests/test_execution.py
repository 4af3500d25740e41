"""Tests for scans and shuffles in physical plans, and for recovery from task failures."""

import contextlib
import io
import re

import pytest
from pyspark import TaskContext

from coldlane.operators import arbitrage, lanes, marts, monitoring, tracks
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import container_state
from coldlane.sources.codec import decode_readings
from coldlane.sources.dataset import Dataset
from coldlane.sources.tables import filter_by_days, raw_table
from tests.builders import reading, write_tables
from tests.compare import assert_same_rows, run_sql


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def recommendations(data):
    spoilage = time_to_spoilage(container_state(data.readings), data.profiles)
    return arbitrage.spoilage_arbitrage(spoilage, data.metadata, data.markets)


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_caller_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_mart_prunes_columns_and_partially_aggregates_before_shuffle(data):
    plan = get_query_plan(
        marts.container_history(marts.flag_temperature(data.readings))
    )
    assert (
        "struct<container_id:string,commodity_type:string,temperature_c:double>" in plan
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")


def test_validity_filter_is_pushed_down_to_scan(data):
    filters = re.search(
        "PushedFilters: .*", get_query_plan(container_state(data.readings), "formatted")
    )[0]
    assert (
        "IsNotNull(timestamp)" in filters
        and "LessThanOrEqual(humidity_pct,100.0)" in filters
    )


def test_recommendations_scan_readings_once_without_shuffling_candidates(data):
    plan = get_query_plan(recommendations(data))
    assert plan.count("FileScan parquet [timestamp") == 1
    post_join_plan = plan[: plan.index("BroadcastHashJoin")]
    assert "Exchange" not in post_join_plan and "Sort [" not in post_join_plan


def test_recommendations_are_correct_with_broadcast_disabled(
    data, sample_dir, without_broadcasts
):
    assert "Broadcast" not in get_query_plan(recommendations(data))
    assert_same_rows(recommendations(data), run_sql("spoilage_arbitrage", sample_dir))


def test_tag_lanes_uses_broadcast_hash_join_without_shuffle(data):
    plan = get_query_plan(lanes.tag_lanes(data.readings, data.lanes))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_filter_by_days_prunes_partitions_or_row_groups(spark, awkward_dir, tmp_path):
    unpartitioned = Dataset(spark, awkward_dir).history
    table = raw_table(spark, f"{tmp_path}/raw_sensor_data.parquet")
    table.load_history(unpartitioned)
    partitioned = Dataset(spark, str(tmp_path)).history
    days = ["2024-03-02", "2024-03-10", None]
    cases = [
        (unpartitioned, "PushedFilters: .*timestamp"),
        (partitioned, "PartitionFilters: .*day"),
    ]
    for history, pattern in cases:
        assert re.search(
            pattern, get_query_plan(filter_by_days(history, days), "formatted")
        )
        assert_same_rows(
            filter_by_days(history, days).select(unpartitioned.columns),
            table.read(days),
        )


def test_decoding_runs_in_jvm_and_parses_each_message_once(data):
    plan = get_query_plan(decode_readings(data.table("sensor_messages")), "formatted")
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("from_json(StructField(values") == 1


def test_tracks_use_one_shuffle_for_unskewed_data(spark, tmp_path):
    rows = [reading(str(i), hour) for i in range(5000) for hour in range(2)]
    readings = Dataset(spark, write_tables(tmp_path, raw_sensor_data=rows)).readings
    assert get_query_plan(tracks.tracks(readings).rows).count("Exchange") == 1


def test_spikes_are_correct_when_baselines_span_many_partitions(
    spark, rows_per_task, tmp_path
):
    rows = [
        reading(str(n), 4 * step, (n + step**2) % 9)
        for n in range(300)
        for step in range(12)
    ]
    rows += [reading("flood", minute / 60, minute**2 % 9) for minute in range(1500)]
    data_dir = write_tables(tmp_path, raw_sensor_data=rows)
    spikes = monitoring.temperature_spikes(Dataset(spark, data_dir).readings)
    expected = run_sql("temperature_spikes", data_dir)
    assert len(expected) > 0
    assert_same_rows(spikes, expected)
    partition_counts = re.findall(
        r"hashpartitioning\(container_id#\d+, day#.*?, (\d+)\)", get_query_plan(spikes)
    )
    assert max(map(int, partition_counts)) >= 2 * len(rows) / rows_per_task


def test_results_are_correct_when_every_scan_task_is_retried(
    spark, awkward_dir, tmp_path
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")

    data = Dataset(spark, awkward_dir)
    flaky_df = data.readings.mapInArrow(
        fail_at_end_of_first_attempt, data.readings.schema
    )
    episodes = monitoring.excursion_episodes(flaky_df, data.profiles)
    assert_same_rows(episodes, run_sql("excursion_episodes", awkward_dir))
    table = raw_table(spark, str(tmp_path))
    table.append(flaky_df, "only")
    assert_same_rows(table.read(), data.readings)
