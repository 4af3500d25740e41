"""Test fitted models against reference calculations and for accuracy on a held-out week."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coldlane import schemas
from coldlane.models import (
    anomalies,
    bands,
    cargo,
    early_warning,
    forecast,
    linear,
    outliers,
)
from coldlane.operators.rows import ROWS_PER_TASK_SETTING
from coldlane.plans.learning import queries
from coldlane.sources.dataset import Dataset
from coldlane.sources.tables import cached
from tests.builders import DAIRY, at, reading, table, write_tables
from tests.compare import (
    assert_same_rows,
    to_pandas,
    max_partition_rows,
    run_sql_as_pandas,
    tuples,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_last_week_start(timestamps):
    return timestamps.max().normalize() - pd.Timedelta(days=6)


def load_spoilage_profiles(data_dir):
    return pd.read_parquet(f"{data_dir}/spoilage_reference.parquet")


def brier_score_ratio(outcomes, probabilities, base_rate):
    outcomes = outcomes.astype(float)
    return ((outcomes - probabilities) ** 2).mean() / (
        (outcomes - base_rate) ** 2
    ).mean()


def compute_sigma_clipped_bands(readings):
    for commodity, group in readings.groupby("commodity_type"):
        for measure in bands.MEASURES if len(group) >= 30 else ():
            inliers, iterations = group[measure], 0
            while (
                is_outlier := (inliers - inliers.mean()).abs()
                > 3 * inliers.std() + 1e-12
            ).any():
                inliers = inliers[~is_outlier]
                iterations = iterations + 1
            yield {
                "commodity_type": commodity,
                "measure": measure,
                "readings": len(group),
                "kept_readings": len(inliers),
                "rounds": iterations,
                "band_min": inliers.min(),
                "band_max": inliers.max(),
                "band_mean": inliers.mean(),
            }


def test_observed_bands_match_reference_sigma_clipping(spark, data_dir):
    expected = list(
        compute_sigma_clipped_bands(run_sql_as_pandas("distinct_readings", data_dir))
    )
    assert_same_rows(queries.observed_commodity_bands(spark, data_dir), expected)


def test_observed_bands_are_exact_beyond_bin_resolution_and_range(spark):
    values = [*np.random.default_rng(1).standard_t(6, 300) / 100, 1e6, 1e9]
    rows = [
        reading("A", hour, value, humidity=70.1) for hour, value in enumerate(values)
    ]
    expected = list(compute_sigma_clipped_bands(pd.DataFrame(rows)))
    assert max(band["rounds"] for band in expected) > 2
    assert_same_rows(bands.observed_bands(table(spark, rows)), expected)


def test_calibrated_rates_match_reference_ridge_fit(spark, data_dir):
    inspections = (
        pd.read_parquet(f"{data_dir}/cargo_inspections.parquet")
        .merge(
            run_sql_as_pandas("time_to_spoilage", data_dir).merge(
                load_spoilage_profiles(data_dir)
            )
        )
        .query("0 <= spoiled_pct < 100 and base_shelf_life_hours > 0")
    )
    result = queries.spoilage_rate_calibration(spark, data_dir)
    expected = []
    for commodity, group in inspections.groupby("commodity_type"):
        base_spoilage = (
            100 * group.hours_elapsed / group.base_shelf_life_hours
        ).to_numpy()
        design = group[["avg_temp_deviation_c", "avg_humidity_deviation_pct"]].mul(
            base_spoilage, axis=0
        )
        excess, prior = (
            group.spoiled_pct - base_spoilage,
            group.filter(like="_rate_").fillna(0).to_numpy()[0],
        )
        fitted = np.linalg.lstsq(np.vstack([design, np.eye(2)]), [*excess, *prior])[0]
        rmses = [
            np.sqrt(((design @ rates - excess) ** 2).mean())
            for rates in (prior, fitted)
        ]
        expected.append(
            dict(zip(result.columns, [commodity, len(group), *fitted, *rmses]))
        )
    assert_same_rows(result, expected)


def test_anomaly_scores_cover_last_week_and_beat_base_rate(spark, data_dir):
    readings = run_sql_as_pandas("distinct_readings", data_dir)
    is_holdout = readings.timestamp >= get_last_week_start(readings.timestamp)
    result = to_pandas(queries.anomaly_classifier(spark, data_dir))
    input_cols = list(result.columns[:4])
    actual, expected = (
        sorted(map(str, df[input_cols].values)) for df in (result, readings[is_holdout])
    )
    assert actual == expected
    assert result.probability.between(0, 1).all()
    if result.anomaly.sum() >= 500:
        base_rate = readings.anomaly[~is_holdout].mean()
        assert brier_score_ratio(result.anomaly, result.probability, base_rate) < 0.6


def test_early_warnings_have_correct_labels_and_beat_base_rate(spark, data_dir):
    readings = run_sql_as_pandas("judged_readings", data_dir)
    events = readings.groupby(
        ["container_id", "timestamp"], as_index=False
    ).outside.any()
    events["outside_ts"] = events.timestamp.where(events.outside)
    next_events = events.groupby("container_id")[["timestamp", "outside_ts"]].shift(-1)
    horizon = events.timestamp + pd.Timedelta(hours=6)
    events["left_band"] = (
        next_events.outside_ts.groupby(events.container_id).bfill() <= horizon
    )
    is_last_in_hour = next_events.timestamp.dt.floor("h") > events.timestamp
    examples = events[
        is_last_in_hour & ~events.outside & (next_events.timestamp <= horizon)
    ]
    is_holdout = examples.timestamp >= get_last_week_start(readings.timestamp)
    result = to_pandas(queries.excursion_early_warning(spark, data_dir))
    columns = ["container_id", "timestamp", "left_band"]
    assert (
        sorted(result[columns].values.tolist())
        == examples[is_holdout][columns].values.tolist()
    )
    assert result.probability.between(0, 1).all()
    if result.left_band.sum() >= 200:
        base_rate = examples.left_band[~is_holdout].mean()
        assert brier_score_ratio(result.left_band, result.probability, base_rate) < 0.97


def test_forecasts_cover_last_week_and_beat_persistence_baseline(spark, data_dir):
    key_cols = ["container_id", "hour_start"]
    hourly = (
        run_sql_as_pandas("hourly_container_series", data_dir)
        .query("readings > 0")
        .sort_values(key_cols)
    )
    hourly["before"] = hourly.groupby("container_id").avg_temperature_c.shift()
    hourly = hourly[
        hourly.hour_start >= get_last_week_start(hourly.hour_start)
    ].dropna()
    result = to_pandas(queries.temperature_forecast(spark, data_dir)).sort_values(
        key_cols
    )
    assert result[key_cols].values.tolist() == hourly[key_cols].values.tolist()
    assert np.allclose(
        result[["actual_c", "previous_c"]], hourly[["avg_temperature_c", "before"]]
    )
    assert np.isfinite(result.forecast_c).all()
    if len(result) >= 1000:
        mae = (
            result[["forecast_c", "previous_c"]]
            .sub(result.actual_c, axis=0)
            .abs()
            .mean()
        )
        assert mae.forecast_c < 0.96 * mae.previous_c


def test_classifier_predicts_commodity_of_unseen_containers(spark, data_dir):
    state = run_sql_as_pandas("container_latest_state", data_dir).query(
        "total_valid_readings >= 10"
    )
    labels = load_spoilage_profiles(data_dir).commodity_type
    predates_holdout = state.first_reading_ts < get_last_week_start(
        state.latest_reading_ts
    )
    is_training = predates_holdout & state.commodity_type.isin(labels)
    result = to_pandas(queries.commodity_classifier(spark, data_dir))
    assert sorted(result.container_id) == sorted(state.container_id[~is_training])
    assert result.predicted_commodity.isin(state.commodity_type[is_training]).all()
    labelled = result[result.declared_commodity.isin(labels)]
    if len(labelled) >= 100:
        assert (
            labelled.predicted_commodity == labelled.declared_commodity
        ).mean() >= 0.6


def test_holdout_labels_do_not_leak_into_anomaly_scores(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    scores = anomalies.score_anomalies(data.readings, data.profiles).drop("anomaly")
    is_holdout = F.col("timestamp") >= min(tuples(scores, "timestamp"))[0]
    flipped = data.readings.withColumn("anomaly", F.col("anomaly") != is_holdout)
    assert_same_rows(
        anomalies.score_anomalies(flipped, data.profiles).drop("anomaly"), scores
    )


def test_future_readings_do_not_leak_into_warnings_or_forecasts(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    cutoff = at(120)
    temp_offset = F.when(F.col("timestamp") >= cutoff, 5).otherwise(0)
    perturbed = data.readings.withColumn(
        "temperature_c", F.col("temperature_c") + temp_offset
    )

    def predict_excursions(readings):
        result = early_warning.excursion_early_warning(readings, data.profiles)
        return result.where(F.col("timestamp") < cutoff).drop("left_band")

    def predict_temperatures(readings):
        result = forecast.temperature_forecast(readings)
        return result.where(F.col("hour_start") <= cutoff).drop("actual_c")

    for predict in (predict_excursions, predict_temperatures):
        original = predict(data.readings)
        assert not original.isEmpty()
        assert_same_rows(predict(perturbed), original)


@pytest.mark.parametrize("earlier_readings", [3, 75])
def test_models_beat_baselines_with_little_training_data(
    spark, large_dir, earlier_readings
):
    data = Dataset(spark, large_dir)
    readings = run_sql_as_pandas("judged_readings", large_dir)
    holdout_start = get_last_week_start(readings.timestamp)
    history = readings[
        (readings.timestamp < holdout_start - pd.Timedelta(days=1)) & ~readings.outside
    ]
    history = history[history.groupby("container_id").timestamp.transform("size") >= 30]
    training_ids = history.sort_values(
        ["container_id", "timestamp"]
    ).reading_id.dropna()[:earlier_readings]
    is_holdout = F.col("timestamp") >= holdout_start.tz_localize("UTC").to_pydatetime()
    subset_df = data.readings.where(
        is_holdout | F.col("reading_id").isin(*training_ids)
    )
    scores = to_pandas(anomalies.score_anomalies(subset_df, data.profiles)).dropna(
        subset="anomaly"
    )
    assert (
        brier_score_ratio(scores.anomaly, scores.probability, scores.anomaly.mean())
        < 0.6
    )
    warnings = to_pandas(
        early_warning.excursion_early_warning(subset_df, data.profiles)
    )
    assert (
        brier_score_ratio(
            warnings.left_band, warnings.probability, warnings.left_band.mean()
        )
        < 1
    )
    forecasts = to_pandas(forecast.temperature_forecast(subset_df))
    mae = (
        forecasts[["forecast_c", "previous_c"]]
        .sub(forecasts.actual_c, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_c < 0.96 * mae.previous_c


@pytest.mark.parametrize(
    "query",
    [
        queries.temperature_forecast,
        queries.excursion_early_warning,
        queries.anomaly_classifier,
    ],
)
def test_training_caches_features_once_in_bounded_partitions(
    spark, rows_per_task, tmp_path, monkeypatch, query
):
    # Use a synthetic fleet in which every feature varies, so that each fit has an exact solution.
    rng = random.Random(5)
    temp_stddevs = [0.5, 1, 2, 12]
    intervals = [0.02, 0.5, 1, 2, 3]
    readings = [
        reading(
            str(n),
            3 * n + step * intervals[n % 5] + 0.6,
            rng.gauss(2.5, temp_stddevs[n % 4]),
            commodity_type="Dairy" if n % 3 else "Fruit",
            anomaly=rng.random() < 0.1,
        )
        for n in range(200)
        for step in range(90 if n % 5 == 0 else 20)
    ]
    profiles = [DAIRY, DAIRY | {"commodity_type": "Fruit", "ideal_temp_max_c": 10}]
    data_dir = write_tables(
        tmp_path, raw_sensor_data=readings, spoilage_reference=profiles
    )
    cache_calls = []

    def spy_on_cached(training_df):
        cache_calls.append((max_partition_rows(training_df), training_df.columns))
        return cached(training_df)

    monkeypatch.setattr(linear, "cached", spy_on_cached)
    repartitioned_result = query(spark, data_dir)
    [(max_rows, columns)] = cache_calls
    assert max_rows < 2 * rows_per_task
    assert columns == ["label", "prior", "features"]
    spark.conf.unset(ROWS_PER_TASK_SETTING)
    assert_same_rows(repartitioned_result, query(spark, data_dir))


def test_models_without_training_data_fall_back(spark):
    readings = table(spark, [reading(hours=hour, anomaly=True) for hour in range(12)])
    profiles = table(spark, [DAIRY], schemas.PROFILES)
    assert set(
        tuples(anomalies.score_anomalies(readings, profiles), "probability")
    ) == {(0,)}
    assert set(tuples(forecast.temperature_forecast(readings), "forecast_c")) == {(2,)}
    assert tuples(cargo.classify_cargo(readings, profiles)) == [("A", "Dairy", None)]


def test_injected_faults_rank_first_with_correct_main_trait(spark):
    faults = {
        "mean_temperature": lambda hour: {"temperature_c": 9},
        "humidity_swing": lambda hour: {"humidity_pct": 70 + 20 * (hour % 2)},
        "longest_silence_hours": lambda hour: {
            "timestamp": at(hour + 40 * (hour > 20))
        },
        "speed_kmh": lambda hour: {"gps_lon": 2 * hour},
    }
    rows = [
        {
            **reading(container_id, hour, 2 + index / 20, gps_lon=hour / 10),
            **(faults[container_id](hour) if container_id in faults else {}),
        }
        for index, container_id in enumerate([*faults, *"ABCDEFGHIJKL"])
        for hour in range(40)
    ]
    no_peer_rows = [
        reading("loner", hour, commodity_type="Mango") for hour in range(40)
    ]
    previous_cargo_rows = [
        reading("A", -hour, -20, commodity_type="Ice") for hour in range(1, 40)
    ]
    ranked = outliers.score_container_outliers(
        table(spark, rows + no_peer_rows + previous_cargo_rows),
        table(spark, [DAIRY], schemas.PROFILES),
    ).collect()
    assert {(row.container_id, row.main_trait) for row in ranked[:4]} == set(
        zip(faults, faults)
    )
    assert ranked[3].unusual_score > 5 * ranked[4].unusual_score
    assert "loner" in [
        row.container_id for row in ranked if row.unusual_score is not None
    ]


def test_containers_with_few_valid_readings_rank_as_outliers(spark):
    rows = [
        reading(container_id, hour) for container_id in "ABCDEF" for hour in range(40)
    ]
    rows += [reading("quiet"), reading("broken", humidity=None)]
    profiles = table(spark, [DAIRY], schemas.PROFILES)
    ranked = outliers.score_container_outliers(table(spark, rows), profiles)
    top_two = [
        (row.container_id, row.main_trait, row.readings) for row in ranked.take(2)
    ]
    assert top_two == [("broken", "invalid_share", 0), ("quiet", "log_readings", 1)]


def test_every_container_is_listed_and_scored(spark, data_dir):
    container_ids = pd.read_parquet(
        f"{data_dir}/raw_sensor_data.parquet"
    ).container_id.dropna()
    result = to_pandas(queries.unusual_containers(spark, data_dir))
    assert sorted(result.container_id) == sorted(set(container_ids))
    assert np.isfinite(result.unusual_score).all()
