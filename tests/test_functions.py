"""Edge case tests for column expressions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from coldlane.functions import clock, conversions, geo, numeric, spoilage, trade
from tests.builders import INFINITY, NAN, at
from tests.compare import records


@pytest.fixture
def values(spark):
    def evaluate(*expressions):
        columns = (
            expr.alias(f"value_{index}") for index, expr in enumerate(expressions)
        )
        return list(records(spark.range(1).select(*columns))[0].values())

    return evaluate


@pytest.fixture
def null(spark):
    return F.lit(None).cast("double")


def test_clamping_functions_propagate_null(values, null):
    assert (
        values(
            numeric.strict_least(100.0, null),
            numeric.strict_greatest(0.0, null),
            numeric.clamp(null, 0, 1),
            trade.arrival_spoilage(10.0, null, 50.0),
            trade.effective_yield(null),
        )
        == [None] * 5
    )


def test_division_by_zero_returns_null(values):
    assert values(numeric.safe_divide(1.0, 0.0), trade.transit_hours(9.0, 3.0)) == [
        None,
        3,
    ]


def test_is_finite_handles_nan_infinity_and_null(values, null):
    checks = map(numeric.is_finite, (1e308, NAN, INFINITY, -INFINITY, null))
    assert values(*checks) == [True, False, False, False, None]


def test_band_bounds_are_inclusive(values):
    deviations = (
        spoilage.band_deviation(value, 1.0, 4.0) for value in (-1.0, 1.0, 4.0, 4.5)
    )
    assert values(*deviations) == [2, 0, 0, 0.5]


def test_risk_level_lower_bounds_are_inclusive(values):
    levels = values(*map(spoilage.risk_level, (39.99, 40, 69.99, 70, 89.99, 90)))
    assert levels == ["Low", "Medium", "Medium", "High", "High", "Critical"]


def test_half_cents_round_away_from_zero(values, null):
    gains = values(trade.arbitrage_gain(1.005, null), trade.arbitrage_gain(0.0, 0.125))
    assert gains == [1.01, -0.13]


def test_great_circle_distances(values, null):
    legs = [
        (0, 179.5, 0, -179.5),
        (60, 0, 60, 1),
        (0, 0, 0, 180),
        (5, 5, 5, 5),
        (95, 0, 85, 180),
    ]
    distances = values(*(geo.haversine_km(*leg) for leg in legs))
    assert distances == pytest.approx([111.195, 55.597, 20015.087, 0, 0], abs=1e-3)
    assert values(geo.haversine_km(0, null, 1, 1), geo.haversine_km(NAN, 0, 1, 1)) == [
        None,
        None,
    ]


def test_calendar_fields_are_in_utc(values):
    before_midnight = F.lit(at(24) - timedelta(microseconds=1))
    assert values(
        clock.utc_date(before_midnight),
        clock.utc_date(F.lit(at(24))),
        clock.utc_date(F.timestamp_seconds(F.lit(-1))),
        clock.hour_start(clock.epoch_hour(before_midnight)),
        clock.hours_between(F.lit(at(0)), F.lit(at(300.25))),
    ) == [date(2024, 3, 1), date(2024, 3, 2), date(1969, 12, 31), at(23), 300.25]


def test_sender_time_zone_applies_only_to_naive_timestamps(values):
    expected = {
        "2024-03-01T10:00:00Z": at(10),
        "2024-03-01T10:00:00.250000+00:00": at(10) + timedelta(seconds=0.25),
        "2024-03-01T10:00:00-05:30": at(15.5),
        "2024-03-01T10:00:00+0100": at(9),
        "2024-03-01T10:00+01": at(9),
        "2024-03-01 10:00:00": at(8),
        **dict.fromkeys(
            ["2024-02-30 10:00:00", "2024-03-01T10:00:00", "2024", "now", ""]
        ),
    }
    timestamps = (
        conversions.parse_timestamp(F.lit(text), "Africa/Johannesburg")
        for text in expected
    )
    assert values(*timestamps) == list(expected.values())


def test_numbers_and_flags_are_converted_strictly(values):
    numbers = {
        "3": 3,
        "-2.5e1": -25,
        ".5": 0.5,
        "-Infinity": -INFINITY,
        "41F": None,
        "": None,
    }
    flags = {
        "TRUE": True,
        "False": False,
        "1": True,
        "0": False,
        "yes": None,
        "2": None,
    }
    assert values(*(conversions.to_number(F.lit(text)) for text in numbers)) == [
        *numbers.values()
    ]
    assert values(*(conversions.to_flag(F.lit(text)) for text in flags)) == [
        *flags.values()
    ]
