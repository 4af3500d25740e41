"""Test spoilage estimates and market recommendations against a hand-calculated example."""

import pytest

from coldlane import schemas
from coldlane.operators import arbitrage
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import container_state
from coldlane.plans.markets import queries
from tests.builders import DAIRY, NAN, at, load, market, reading, row, table
from tests.compare import records, tuples

MEAT_PROFILE = row(schemas.PROFILES, "Meat", -2, 4, 80, 90, 0, 0.25, 0.05)

# Commodity, first and second temperature, first and second humidity, and hours between readings.
TRIPS = {
    "G1": ("Dairy", 2, 3, 80, 80, 10),
    "G2": ("Dairy", 5, 7, 90, 100, 20),
    "G3": ("Dairy", -3, 8, 80, 80, 70),
    "G4": ("Dairy", -1, -1, 80, 80, 60),
    "G5": ("Dairy", 2, 2, 80, 80, 150),
    "G6": ("Meat", 0, 0, 85, 85, 10),
    "G7": ("Mango", 9, 9, 85, 85, 10),
}
FLEET_READINGS = [
    reading(container_id, hours, temperature, humidity, commodity_type=commodity)
    for container_id, (
        commodity,
        first_c,
        last_c,
        first_pct,
        last_pct,
        duration,
    ) in TRIPS.items()
    for hours, temperature, humidity in (
        (0, first_c, first_pct),
        (duration, last_c, last_pct),
    )
]
ORIGINS = {
    "G1": "K1",
    "G2": "K3",
    "G3": "K9",
    "G4": "K2",
    "G5": "K2",
    "G6": "K1",
    "G7": "K1",
}
MARKETS = [
    market("K1", 0, 10),
    market("K2", 1, 12),
    market("K3", 10, 15),
    market("K4", 1, 99, 0),
]


def compute_time_to_spoilage(spark, readings):
    profiles = table(spark, [DAIRY, MEAT_PROFILE], schemas.PROFILES)
    return time_to_spoilage(container_state(table(spark, readings)), profiles)


def recommend(spark, readings, loads, markets):
    return arbitrage.spoilage_arbitrage(
        compute_time_to_spoilage(spark, readings),
        table(spark, loads, schemas.CONTAINER_METADATA),
        table(spark, markets, schemas.MARKETS),
    )


def test_spoilage_matches_worked_example(spark):
    assert tuples(
        compute_time_to_spoilage(spark, FLEET_READINGS),
        "container_id",
        "avg_temp_deviation_c",
        "avg_humidity_deviation_pct",
        "peak_temp_deviation_c",
        "degradation_factor",
        "remaining_shelf_life_hours",
        "spoilage_pct",
        "risk_level",
    ) == [
        ("G1", 0, 0, 0, 1, 100, 10, "Low"),
        ("G2", 2, 10, 3, 2, 50, 40, "Medium"),
        ("G3", 0, 0, 4, 1, 100, 70, "High"),
        ("G4", 2, 0, 2, 1.5, 66.7, 90, "Critical"),
        ("G5", 0, 0, 0, 1, 100, 100, "Critical"),
        ("G6", 0, 0, 0, 1, 0, 0, "Low"),
    ]


def test_recommendations_match_worked_example(spark):
    recommendations = recommend(
        spark, FLEET_READINGS, [load(*pair) for pair in ORIGINS.items()], MARKETS
    )
    metrics = arbitrage.order_by_gain(recommendations).drop(
        "risk_level", "spoilage_pct", "recommended_market", "commodity_type"
    )
    assert [tuple(record) for record in metrics.collect()] == [
        ("G2", 533.87, "K2", 111.2, 2.2, 44.45, 0.556, 666.63, 11.12, 655.51, 121.64),
        ("G3", 322.19, "K2", 111.2, 2.2, 72.22, 0.278, 333.31, 11.12, 322.19, 0),
        ("G1", 142.19, "K2", 111.2, 2.2, 12.22, 0.878, 1053.31, 11.12, 1042.19, 900),
        ("G4", 31.13, "K1", 0, 0, 90, 0.1, 100, 0, 100, 68.87),
        ("G5", 11.12, "K1", 0, 0, 100, 0, 0, 0, 0, -11.12),
    ]


def test_current_values_come_from_latest_valid_reading(spark):
    readings = [
        reading(hours=0, anomaly=True),
        reading(hours=5, reading_id=None, temperature=9),
        reading(hours=5, reading_id="a", temperature=8),
        reading(
            hours=5, reading_id="b", temperature=1, commodity_type="Meat", gps_lon=None
        ),
        reading(hours=9, temperature=NAN),
        reading(hours=9, humidity=100.5),
    ]
    assert tuples(container_state(table(spark, readings))) == [
        ("A", "Meat", at(0), at(5), 5, 1, 80, 0, None, 5, 9, 1, 80, 1, 4)
    ]


def test_profit_ties_are_broken_by_lowest_market_id(spark):
    tied_markets = [market(market_id, 1, 12) for market_id in ("K8", None, "K7")]
    recommendations = recommend(spark, [reading()], [load("A")], tied_markets)
    assert tuples(recommendations, "recommended_market_id") == [("K7",)]


def test_container_with_null_longitude_is_kept_with_null_profit(spark):
    recommendations = recommend(
        spark, [reading(gps_lon=None)], [load("A", "K2")], MARKETS
    )
    columns = ("recommended_market_id", "distance_to_market_km", "estimated_profit")
    assert tuples(recommendations, *columns) == [("K1", None, None)]


@pytest.mark.parametrize("price, profit", [(10, 8699.77), (0.01, -0.1)])
def test_conflicting_quantities_resolve_to_most_profitable(spark, price, profit):
    loads = [load("A", quantity=quantity) for quantity in (50, 1, None, 900, 50)]
    recommendations = recommend(spark, [reading()], loads, [market("K", 1, price)])
    assert tuples(recommendations, "recommended_market_profit") == [(profit,)]


def test_recommendations_are_sorted_and_within_bounds(spark, sample_dir):
    rows = records(queries.spoilage_arbitrage(spark, sample_dir))

    def get_sort_key(record):
        gain = record["estimated_profit"]
        return gain is None, -(gain or 0), record["container_id"]

    assert rows == sorted(rows, key=get_sort_key)
    assert all(0 <= record["spoilage_pct"] <= 100 for record in rows)
    assert all(0 <= (record["effective_yield"] or 0) <= 1 for record in rows)
    assert all(
        record["estimated_profit"] >= 0
        for record in rows
        if record["origin_sell_now_profit"]
    )
