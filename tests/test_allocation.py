"""Tests for allocations against a sequential reference and the equilibrium condition."""

import math

import pytest
from pyspark.sql import functions as F

from coldlane.operators.allocation import capacity_allocation
from coldlane.operators.price_impact import price_impact_allocation
from coldlane.plans.markets import queries
from tests.compare import assert_same_rows, to_pandas, run_sql_as_pandas


def allocate_greedily(candidates):
    key_cols = ["commodity_type", "container_id", "market_id"]
    offers = (
        candidates.groupby(key_cols)
        .profit.max()
        .round(2)
        .reset_index()
        .query("profit > 0")
    )
    allocations = []
    for commodity, group in offers.groupby("commodity_type"):
        capacity = math.ceil(
            2 * group.container_id.nunique() / group.market_id.nunique()
        )
        remaining = dict.fromkeys(group.market_id, capacity)
        assigned = {}
        for neg_profit, container, market in sorted(
            zip(-group.profit, group.container_id, group.market_id)
        ):
            if container not in assigned and remaining[market] > 0:
                assigned[container], remaining[market] = (
                    market,
                    -neg_profit,
                ), remaining[market] - 1
        for container, max_profit in group.groupby("container_id").profit.max().items():
            market, profit = assigned.get(container, (None, None))
            values = (
                commodity,
                container,
                market,
                profit,
                round(max_profit - (profit or 0), 2),
            )
            allocations.append(
                dict(zip([*key_cols, "profit", "forgone_profit"], values))
            )
    return allocations


def load_candidates(data_dir):
    cargo = run_sql_as_pandas("time_to_spoilage", data_dir)[
        ["container_id", "commodity_type"]
    ]
    return run_sql_as_pandas("market_ranking", data_dir).merge(cargo)


@pytest.fixture(scope="module")
def contested(spark):
    """Return candidates where most containers prefer the same markets, with many tied profits."""
    rows = [
        (
            f"C{container}",
            commodity,
            f"M{market}",
            market,
            container == market,
            0.9,
            100,
            20.0 - market,
            profit,
        )
        for commodity, containers in (("Dairy", range(90)), ("Meat", range(90, 100)))
        for container in containers
        for market in range(8 if container % 9 else 1)
        for profit in [1000.0 - 100 * market + 150 * (container * (market + 3) % 4)]
    ]
    columns = (
        "container_id commodity_type market_id market_order is_origin effective_yield "
        "quantity_units price_per_unit profit"
    )
    return spark.createDataFrame(rows, columns.split())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_capacity_allocation_matches_greedy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.capacity_allocation(spark, data_dir),
        allocate_greedily(load_candidates(data_dir)),
    )


def test_capacity_allocation_matches_greedy_reference_under_contention(contested):
    expected = allocate_greedily(to_pandas(contested))
    assert any(row["market_id"] is None for row in expected)
    assert_same_rows(capacity_allocation(contested), expected)


def assert_no_container_can_improve(candidates, **kwargs):
    result = to_pandas(price_impact_allocation(candidates, 0.1, **kwargs))
    allocations = result.set_index("container_id")
    for _, offers in to_pandas(candidates).groupby("commodity_type"):
        avg_market_units = (
            100 * offers.container_id.nunique() / offers.market_id.nunique()
        )
        slope = 0.1 * offers.price_per_unit / avg_market_units
        units = 90 * ~offers.is_origin
        is_chosen = offers.market_id == offers.container_id.map(allocations.market_id)
        supply = (units * is_chosen).groupby(offers.market_id).transform("sum")
        profit = offers.profit - units * slope * (supply + units * ~is_chosen)
        reported_profit = offers.container_id.map(allocations.profit)
        assert list(profit[is_chosen]) == pytest.approx(
            list(reported_profit[is_chosen]), abs=0.006
        )
        chosen_profit = (
            (profit * is_chosen).groupby(offers.container_id).transform("sum")
        )
        assert (profit - chosen_profit).max() <= 0.01
    assert len(result) == candidates.select("container_id").distinct().count()
    assert result.market_id.nunique() > 4


@pytest.mark.parametrize("containers_per_shard", [1000, 30, 4])
def test_price_impact_allocation_reaches_equilibrium(contested, containers_per_shard):
    assert_no_container_can_improve(
        contested, containers_per_shard=containers_per_shard
    )


def test_price_impact_allocation_reaches_equilibrium_for_large_fleet(spark):
    container = F.floor(F.col("id") / 12)
    market = F.col("id") % 12
    candidates = spark.range(12 * 20_000).select(
        F.concat(F.lit("C"), container).alias("container_id"),
        F.lit("Dairy").alias("commodity_type"),
        F.concat(F.lit("M"), market).alias("market_id"),
        market.alias("market_order"),
        (container % 50 == market).alias("is_origin"),
        F.lit(0.9).alias("effective_yield"),
        F.lit(100).alias("quantity_units"),
        (200.0 - market).alias("price_per_unit"),
        (15_000 - 200 * market + F.pmod(F.xxhash64("id"), 300_000) / 100).alias(
            "profit"
        ),
    )
    assert_no_container_can_improve(candidates)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_diverted_loads_settle_below_listed_price(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = to_pandas(queries.price_impact_allocation(spark, data_dir))
    candidates = load_candidates(data_dir)
    assert sorted(result.container_id) == sorted(set(candidates.container_id))
    assert result.switch_gain.max() <= 0.01 and result.profit.min() >= 0
    sold = result.dropna(subset="market_id")
    assert ((sold.settled_price < sold.listed_price) == sold.diverted).all()
    assert set(sold.container_id) <= set(candidates.query("profit > 0").container_id)


def test_equilibrium_is_independent_of_row_order(contested):
    reversed_df = contested.sparkSession.createDataFrame(contested.collect()[::-1])
    assert_same_rows(
        price_impact_allocation(reversed_df), price_impact_allocation(contested)
    )
