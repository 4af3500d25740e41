"""Queries for market recommendations, planning and allocation."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.operators import allocation, arbitrage, planning, price_impact
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import container_state
from coldlane.plans.jobs import build_recommendations
from coldlane.session import checkpoint, work_folder
from coldlane.sources.dataset import Dataset
from coldlane.sources.files import split_records
from coldlane.sources.price_lists import parse_price_list


def _spoilage(dataset: Dataset) -> DataFrame:
    return time_to_spoilage(container_state(dataset.readings), dataset.profiles)


def _candidates(dataset: Dataset) -> DataFrame:
    loads = arbitrage.prune_dominated_loads(dataset.metadata)
    return arbitrage.build_priced_candidates(_spoilage(dataset), loads, dataset.markets)


def spoilage_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each container's most profitable market and the gain over its origin market."""
    dataset = Dataset(spark, data_dir)
    return build_recommendations(
        _spoilage(dataset), dataset.metadata, dataset.markets, work_folder(spark)
    )


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all markets for each container, with a profit breakdown."""
    dataset = Dataset(spark, data_dir)
    return arbitrage.market_ranking(
        _spoilage(dataset), dataset.metadata, dataset.markets
    )


def rescue_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's remaining hours and the markets it can still reach."""
    dataset = Dataset(spark, data_dir)
    return planning.rescue_deadlines(_spoilage(dataset), dataset.markets)


def cargo_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate in-transit and spoiled cargo value by commodity and risk level, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return planning.cargo_value_at_risk(
        _spoilage(dataset), dataset.metadata, dataset.markets
    )


def market_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cargo and gain by recommended market."""
    return planning.market_inflows(
        arbitrage.best_market(_candidates(Dataset(spark, data_dir)))
    )


def arbitrage_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk, best market and profit under what-if scenarios.

    The scenarios delay dispatch by one or three days, or double the freight cost.
    """
    dataset = Dataset(spark, data_dir)
    state = container_state(dataset.readings)
    return planning.arbitrage_scenarios(
        state, dataset.profiles, dataset.metadata, dataset.markets
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the containers to reroute once the updated market prices are loaded."""
    dataset = Dataset(spark, data_dir)
    spoilage = checkpoint(_spoilage(dataset))
    new_prices = parse_price_list(
        split_records(dataset.table("price_files")), "market_price_data"
    )
    return planning.recommendation_changes(
        arbitrage.spoilage_arbitrage(spoilage, dataset.metadata, dataset.markets),
        arbitrage.spoilage_arbitrage(spoilage, dataset.metadata, new_prices.rows),
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest end-of-day recommendations and compute the cost of each day of delay."""
    dataset = Dataset(spark, data_dir)
    return planning.recommendation_backtest(
        dataset.readings, dataset.profiles, dataset.metadata, dataset.markets
    )


def best_city_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paying city for each container's cargo, regardless of location."""
    dataset = Dataset(spark, data_dir)
    state = container_state(dataset.readings)
    return planning.best_city_price(
        state, dataset.profiles, dataset.table("city_prices")
    )


def capacity_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate containers to markets, capping each market at twice an equal share."""
    return allocation.capacity_allocation(_candidates(Dataset(spark, data_dir)))


def price_impact_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate containers to markets, given that diverted cargo lowers prices.

    The result is an equilibrium: no container gains by switching markets.
    """
    return price_impact.price_impact_allocation(_candidates(Dataset(spark, data_dir)))
