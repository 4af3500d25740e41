"""Test mean kinetic temperatures and clock offsets against hand-calculated values."""

import pytest

from coldlane import schemas
from coldlane.operators.delivery import sender_clock_offsets
from coldlane.operators.monitoring import mean_kinetic_temperature
from tests.builders import DAIRY, message, reading, table
from tests.compare import tuples


def compute_mean_kinetic_temperature(spark, rows, *fault_codes):
    profiles = table(spark, [DAIRY], schemas.PROFILES)
    result = mean_kinetic_temperature(table(spark, rows), profiles, fault_codes)
    return tuples(
        result, "container_id", "observed_hours", "fault_readings", "mean_kinetic_c"
    )


def test_mean_kinetic_temperature_of_deep_frozen_loads(spark):
    rows = [reading("steady", hour, -86) for hour in range(3)]
    rows += [reading("warmed", hour, -81 if hour else -60) for hour in range(10)]
    # Degradation is 168.6 times as fast at 213.15 K as at 192.15 K, so the mean relative rate over
    # the ten hours is 17.76, and 10,000 / (10,000 / 192.15 - ln 17.76) is 203.39 K.
    assert compute_mean_kinetic_temperature(spark, rows) == [
        ("steady", 3, 0, pytest.approx(-86)),
        ("warmed", 10, 0, pytest.approx(-69.76, abs=0.01)),
    ]


def test_duplicates_do_not_affect_mean_kinetic_temperature(spark):
    cold = reading("A", 0, 2)
    warm = reading("A", 0.5, 20)
    assert compute_mean_kinetic_temperature(
        spark, [warm, *[cold] * 20]
    ) == compute_mean_kinetic_temperature(spark, [warm, cold])


def test_fault_codes_are_counted_instead_of_averaged(spark):
    rows = [reading("A", 0, 5), reading("A", 1, 85), reading("B", 0, -273.15)]
    assert compute_mean_kinetic_temperature(spark, rows, 85) == [
        ("A", 1, 1, pytest.approx(5)),
        ("B", 0, 1, None),
    ]


def test_reports_clock_offset_and_sample_size_per_sender(spark):
    messages = [
        message(n, reading("ahead", n + 2), n + delay)
        for n, delay in enumerate([0, 0.01, 50])
    ]
    messages += [
        message(3, reading("once", 1), 6.5),
        message(4, reading("no clock", timestamp=None)),
    ]
    offsets = sender_clock_offsets(table(spark, messages, schemas.MESSAGES))
    assert tuples(offsets, "container_id", "messages", "clock_offset_hours") == [
        ("ahead", 3, 2),
        ("no clock", 0, None),
        ("once", 1, -5.5),
    ]
