"""Test sketch-based estimates against exact results."""

from datetime import timedelta

import pandas as pd
import pytest

from coldlane.operators.sketches import PERCENTILES, heavy_hitter_containers
from coldlane.plans.geography.queries import approx_active_containers
from coldlane.plans.monitoring.queries import approx_temperature_percentiles
from coldlane.plans.quality.queries import approx_chatty_containers
from tests.compare import to_pandas, run_sql_as_pandas


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    readings = run_sql_as_pandas("stg_sensor_data", data_dir).dropna(subset="timestamp")
    readings = readings.query("abs(temperature_c) < inf").fillna(
        {"commodity_type": "none"}
    )
    by_day = readings.assign(reading_date=readings.timestamp.dt.date)
    rollup_input = pd.concat([by_day, readings.assign(reading_date="none")])
    key_cols = ["commodity_type", "reading_date"]
    result = to_pandas(approx_temperature_percentiles(spark, data_dir)).fillna("none")
    estimates = result.set_index(key_cols).to_dict("index")
    for group_key, values in rollup_input.groupby(key_cols, sort=False).temperature_c:
        estimate = estimates.pop(group_key)
        assert estimate["readings"] == len(values)
        for name, quantile in PERCENTILES.items():
            assert (values == estimate[name]).any()
            assert (values < estimate[name]).mean() <= quantile + 0.01
            assert (values <= estimate[name]).mean() >= quantile - 0.01
    assert not estimates


def test_container_counts_are_within_five_percent(spark, data_dir):
    readings = run_sql_as_pandas("lane_tagging", data_dir).dropna(
        subset=["container_id", "timestamp", "lane"]
    )
    by_lane_day = readings.groupby(["lane", readings.timestamp.dt.date]).container_id
    reading_counts = by_lane_day.size().to_dict()
    distinct_ids = by_lane_day.agg(set).to_dict()
    result = approx_active_containers(spark, data_dir).collect()
    assert {
        (row.lane, row.reading_date): row.readings for row in result
    } == reading_counts
    for row in result:
        for estimate, window_days in (
            (row.containers_day, 1),
            (row.containers_week, 7),
        ):
            keys = [
                (row.lane, row.reading_date - timedelta(days=lag))
                for lag in range(window_days)
            ]
            exact = len(set().union(*(distinct_ids.get(key, ()) for key in keys)))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_heavy_hitters_are_detected(spark, data_dir):
    exact = run_sql_as_pandas("stg_sensor_data", data_dir).container_id.value_counts()
    heavy_hitters = to_pandas(approx_chatty_containers(spark, data_dir)).set_index(
        "container_id"
    )
    total = exact.sum()
    assert (heavy_hitters.fleet_readings == total).all()
    assert set(exact[exact >= 0.002 * total].index) <= set(heavy_hitters.index)
    assert (exact[heavy_hitters.index] >= 0.001 * total).all()
    assert (
        (exact[heavy_hitters.index] - heavy_hitters.estimated_readings).abs()
        <= 0.001 * total
    ).all()


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    ids = spark.range(500_000).selectExpr(
        "if(id % 500 = 0, '', string(id)) AS container_id"
    )
    ((container_id, estimate, total),) = heavy_hitter_containers(ids).collect()
    assert (container_id, total) == ("", 500_000) and abs(estimate - 1000) <= 500
