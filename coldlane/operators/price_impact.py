"""Allocate loads to markets, accounting for the allocation's own price impact.

A load sold at its origin is expected supply and gets the listed price. Diverted cargo is extra
supply: each sellable unit lowers the price for all diverted loads at that market, following a
linear demand curve. A load may also remain unsold, for a profit of zero.

Two loads at the same market impose equal costs on each other, which makes this a potential game
(Monderer and Shapley, 1996), so best-response dynamics are guaranteed to converge.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.numeric import is_finite, or_zero, safe_divide
from coldlane.operators.arbitrage import preference
from coldlane.session import checkpoint, pickle_by_value, shuffle_partitions
from coldlane.sources.tables import cached

CONTAINERS_PER_SHARD = 8_000

# The allocation has converged when no container gains more than a cent by switching.
MIN_GAIN = 0.01

# Top-N selection first runs on this many buckets per shard, so no task sorts all of its containers.
_PARTS_PER_SHARD = 256

_MARKET_KEY = ["commodity_type", "market_id"]
_SHARD_KEY = ["commodity_type", "shard"]


def _solve_shard_equilibrium(shard: pd.DataFrame) -> pd.DataFrame:
    """Run best-response updates on one shard until convergence and return the changed offers.

    All shards of a commodity update in parallel. To avoid overshooting, each scales its supply
    changes by the shard count, as if the others made the same moves (Ma et al., "Adding vs.
    averaging in distributed primal-dual optimization", 2015). With one shard this is plain best
    response.
    """
    # There can be multiple equilibria; updating in id order keeps the result deterministic.
    row, column = (
        shard[name].factorize(sort=True)[0] for name in ("container_id", "market_id")
    )
    unsold_idx = column.max() + 1
    shape = (row.max() + 1, unsold_idx + 1)
    listed_profit = np.full(shape, -np.inf)
    units = np.zeros(shape)
    slope = np.zeros(shape[1])
    supply = np.zeros(shape[1])
    listed_profit[row, column], listed_profit[:, unsold_idx] = shard["listed_profit"], 0
    units[row, column] = shard["diverted_units"]
    slope[column], supply[column] = shard["price_slope"], shard["supply"]
    num_shards = shard["shards"].iloc[0]
    scaled_units = units * num_shards
    min_gain = MIN_GAIN / 2
    was_chosen = shard["chosen"].to_numpy()
    choice = np.full(shape[0], unsold_idx)
    choice[row[was_chosen]] = column[was_chosen]

    def compute_profits(containers: np.ndarray) -> np.ndarray:
        is_alternative = np.arange(shape[1]) != choice[containers, None]
        projected_supply = supply + is_alternative * scaled_units[containers]
        return listed_profit[containers] - units[containers] * slope * projected_supply

    all_containers = np.arange(shape[0])
    while True:
        profits = compute_profits(all_containers)
        improvable = all_containers[
            profits.max(axis=1) > profits[all_containers, choice] + min_gain
        ]
        if not improvable.size:
            break
        for container in improvable:
            profits = compute_profits(container)
            current = choice[container]
            best = profits.argmax()
            if profits[best] > profits[current] + min_gain:
                supply[current] -= scaled_units[container, current]
                supply[best] += scaled_units[container, best]
                choice[container] = best
    is_chosen = choice[row] == column
    return shard.assign(chosen=is_chosen)[is_chosen != was_chosen]


def _build_offers(candidates: DataFrame) -> DataFrame:
    """Return the terms of the best candidate per container and market; null if unprofitable."""
    diverted_units = F.when(F.col("is_origin"), 0.0).otherwise(
        F.col("effective_yield") * F.col("quantity_units")
    )
    terms = F.struct(
        F.col("profit").alias("listed_profit"),
        F.col("price_per_unit").alias("listed_price"),
        diverted_units.alias("diverted_units"),
        "quantity_units",
        "is_origin",
    )
    is_profitable = (
        F.isnotnull("market_id")
        & is_finite("profit")
        & (F.least("profit", "quantity_units", "price_per_unit") > 0)
    )
    return (
        candidates.groupBy("container_id", *_MARKET_KEY)
        .agg(F.min_by(terms, F.when(is_profitable, preference())).alias("terms"))
        .select("container_id", *_MARKET_KEY, "terms.*")
    )


def _with_demand(
    offers: DataFrame, price_drop: float, containers_per_shard: int
) -> DataFrame:
    """Add each market's demand curve slope and the number of `shards` for its commodity."""
    commodity_totals = (
        offers.groupBy("container_id", "commodity_type")
        .agg(F.max("quantity_units").alias("units"))
        .groupBy("commodity_type")
        .agg(F.sum("units").alias("units"), F.count("*").alias("containers"))
    )
    even_share = F.col("units") / F.count("*").over(
        Window.partitionBy("commodity_type")
    )
    demand = (
        offers.groupBy(*_MARKET_KEY)
        .agg(F.max("listed_price").alias("price"))
        .join(commodity_totals, "commodity_type")
        .select(
            *_MARKET_KEY,
            safe_divide(price_drop * F.col("price"), even_share).alias("price_slope"),
            F.ceil(F.col("containers") / containers_per_shard).alias("shards"),
        )
    )
    return offers.join(demand, _MARKET_KEY)


def _with_allocation_state(offers: DataFrame, sales: DataFrame) -> DataFrame:
    """Flag the `chosen` offers and add the total `supply` they divert to each market."""
    supply = sales.groupBy(*_MARKET_KEY).agg(F.sum("diverted_units").alias("supply"))
    # There is at most one row per market. A local relation has a known size, so Spark broadcasts
    # it when it is small enough, which avoids shuffling the offers.
    supply = offers.sparkSession.createDataFrame(supply.toArrow())
    choices = sales.select("container_id", F.col("market_id").alias("choice"))
    return (
        offers.join(choices, "container_id", "left")
        .join(supply, _MARKET_KEY, "left")
        .withColumns(
            {"chosen": F.equal_null("market_id", "choice"), "supply": or_zero("supply")}
        )
        .drop("choice")
    )


def _price_impact() -> Column:
    """Return the drop from a market's listed price, assuming this container sells there."""
    supply = F.col("supply") + F.when(F.col("chosen"), 0.0).otherwise(
        F.col("diverted_units")
    )
    return F.when(F.col("is_origin"), 0.0).otherwise(F.col("price_slope") * supply)


def _profit() -> Column:
    return F.col("listed_profit") - F.col("diverted_units") * _price_impact()


def _compute_switching_gains(allocation: DataFrame) -> DataFrame:
    """Compute each container's `gain` from switching to its best alternative at actual supply."""
    is_chosen = F.col("chosen")
    best_alternative = F.max(F.when(is_chosen, 0.0).otherwise(_profit()))
    gain = best_alternative - or_zero(F.max(F.when(is_chosen, _profit())))
    by_container = allocation.groupBy("container_id", "commodity_type", "shards")
    return by_container.agg(gain.alias("gain"), F.max("quantity_units").alias("units"))


def _select_switch_candidates(
    gains: DataFrame, iteration: int, containers_per_shard: int
) -> DataFrame:
    """Select the top containers per shard for commodities that have not converged.

    Containers that gain by switching rank first, followed by those closest to gaining.
    """
    can_improve = F.col("gain") > MIN_GAIN
    unconverged = gains.where(can_improve).select("commodity_type").distinct()
    num_shards = F.greatest(F.ceil(F.col("shards") * 0.5**iteration), F.lit(1))
    sharded = gains.join(unconverged, "commodity_type", "left_semi").withColumn(
        "shards", num_shards
    )
    sharded = sharded.withColumn(
        "shard", F.pmod(F.xxhash64("container_id", F.lit(iteration)), "shards")
    )
    priority = (
        can_improve.desc(),
        (F.col("gain") / F.col("units")).desc(),
        "container_id",
    )
    for partition_key in (
        [*_SHARD_KEY, F.pmod(F.hash("container_id"), _PARTS_PER_SHARD)],
        _SHARD_KEY,
    ):
        rank = F.row_number().over(Window.partitionBy(partition_key).orderBy(*priority))
        sharded = sharded.withColumn("rank", rank).where(
            F.col("rank") <= containers_per_shard
        )
    return sharded.select("container_id", "shard", "shards")


def _solve_equilibrium(offers: DataFrame, containers_per_shard: int) -> DataFrame:
    """Iterate until no container gains by switching, and return the chosen offers.

    The first iteration updates all shards in parallel, giving an approximate solution. Each later
    one halves the shard count and updates only the containers closest to switching, holding the
    rest fixed. A single shard sees the true effect of its moves, so the iterations end in an exact
    equilibrium.
    """
    sale_cols = ["container_id", *_MARKET_KEY, "diverted_units"]
    sales = offers.select(sale_cols).where(F.lit(False))
    for iteration in count():
        allocation = _with_allocation_state(offers, sales)
        gains = checkpoint(_compute_switching_gains(allocation))
        if gains.where(F.col("gain") > MIN_GAIN).isEmpty():
            return sales
        switch_candidates = _select_switch_candidates(
            gains, iteration, containers_per_shard
        )
        sharded = allocation.drop("shards").join(switch_candidates, "container_id")
        by_shard = sharded.repartition(
            shuffle_partitions(offers.sparkSession), *_SHARD_KEY
        )
        solve_shard = pickle_by_value(_solve_shard_equilibrium)
        moves = checkpoint(
            by_shard.groupBy(_SHARD_KEY).applyInPandas(solve_shard, sharded.schema)
        )
        if moves.isEmpty():
            # The apparent gain was floating-point rounding error on very large profits.
            return sales
        unchanged = sales.join(moves, "container_id", "left_anti")
        sales = checkpoint(unchanged.union(moves.where("chosen").select(sale_cols)))


def price_impact_allocation(
    candidates: DataFrame,
    price_drop: float = 0.05,
    containers_per_shard: int = CONTAINERS_PER_SHARD,
) -> DataFrame:
    """Compute an equilibrium allocation in which no container gains by switching markets.

    A market's price falls by the fraction `price_drop` when an even share of the commodity's
    cargo is diverted to it. `market_id` is null for a load with no known profitable market.
    `switch_gain` is the maximum remaining gain from a unilateral switch, which is at most a cent.
    `containers_per_shard` limits the number of containers a task holds in memory.
    """
    offers = checkpoint(_build_offers(candidates))
    is_profitable = F.isnotnull("listed_profit")
    priced = checkpoint(
        _with_demand(offers.where(is_profitable), price_drop, containers_per_shard)
    )
    num_partitions = shuffle_partitions(offers.sparkSession)
    with cached(priced.repartition(num_partitions, "container_id")) as by_container:
        allocation = _with_allocation_state(
            priced, _solve_equilibrium(by_container, containers_per_shard)
        )
    is_chosen = F.col("chosen")
    price_impact = _price_impact()
    profit = _profit()
    sale = F.struct(
        "market_id",
        (~F.col("is_origin")).alias("diverted"),
        "listed_price",
        (F.col("listed_price") - price_impact).alias("settled_price"),
    )
    all_offers = allocation.unionByName(
        offers.where(~is_profitable), allowMissingColumns=True
    )
    outcomes = all_offers.groupBy("container_id", "commodity_type").agg(
        F.max(F.when(is_chosen, sale)).alias("sale"),
        or_zero(F.max(F.when(is_chosen, profit))).alias("profit"),
        F.max("listed_profit").alias("best_listed"),
        F.greatest(F.max(profit), F.lit(0.0)).alias("best_now"),
    )
    return outcomes.select(
        "container_id",
        "commodity_type",
        "sale.*",
        F.round("profit", 2).alias("profit"),
        F.round(F.col("best_listed") - F.col("profit"), 2).alias("forgone_profit"),
        F.round(F.col("best_now") - F.col("profit"), 2).alias("switch_gain"),
    )
