"""Capacity-constrained allocation of containers to markets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.numeric import finite_or_null, or_false, or_zero
from coldlane.session import checkpoint, shuffle_partitions
from coldlane.sources.tables import cached

_OFFER_COLUMNS = ("container_id", "commodity_type", "market_id", "profit")
_MARKET_KEY = ["commodity_type", "market_id"]


def market_offers(candidates: DataFrame) -> DataFrame:
    """Return the maximum profit per container and market, rounded to two decimals, if positive."""
    return (
        candidates.where(F.isnotnull("market_id"))
        .groupBy(*_OFFER_COLUMNS[:3])
        .agg(F.round(F.max(finite_or_null("profit")), 2).alias("profit"))
        .where(F.col("profit") > 0)
    )


def _rank_offers(offers: DataFrame) -> DataFrame:
    """Range-partition offers and add their priority (`turn`) and partition ID (`slice`)."""
    sort_cols = "commodity_type", F.desc("profit"), "container_id", "market_id"
    partitioned = offers.repartitionByRange(
        shuffle_partitions(offers.sparkSession), *sort_cols
    )
    id_cols = {"turn": F.monotonically_increasing_id(), "slice": F.spark_partition_id()}
    return checkpoint(partitioned.sortWithinPartitions(*sort_cols).withColumns(id_cols))


def _rank_bids_by_market(bids: DataFrame) -> DataFrame:
    """Add each bid's rank within its market as `place`, computed per slice to handle skew."""
    slice_key = [*_MARKET_KEY, "slice"]
    offset = F.sum("count").over(
        Window.partitionBy(*_MARKET_KEY).orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        bids.groupBy(slice_key).count().select(*slice_key, offset.alias("ahead"))
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(slice_key).orderBy("turn")
    )
    return bids.join(slice_offsets, slice_key).select(
        *bids.columns, rank.alias("place")
    )


def _find_accepted_offers(offers: DataFrame) -> DataFrame:
    """Compute in parallel the offers that a sequential greedy allocation would accept.

    Uses deferred acceptance (Gale and Shapley, 1962). Each market tentatively accepts its top
    bids up to capacity. Only rejected containers bid again, each with its best offer that meets
    a market's cutoff. Both sides share one ranking, so the matching is unique and equals the
    greedy result.
    """
    open_offers = offers
    accepted = offers.where(F.lit(False))
    top_priority = F.min("turn").over(Window.partitionBy("container_id"))
    while True:
        bids = (
            open_offers.withColumn("best", top_priority)
            .where("turn = best")
            .select(*offers.columns)
        )
        with cached(accepted.union(bids)) as active_bids:
            ranked = checkpoint(_rank_bids_by_market(active_bids))
        rejected = ranked.where("place > room").select("container_id")
        accepted = ranked.where("place <= room").drop("place")
        if rejected.isEmpty():
            return accepted
        cutoffs = ranked.where("place = room").select(
            *_MARKET_KEY, F.col("turn").alias("cutoff")
        )
        open_offers = (
            offers.join(rejected, "container_id", "left_semi")
            .join(cutoffs, _MARKET_KEY, "left")
            .where(~or_false(F.col("turn") > F.col("cutoff")))
        )


def capacity_allocation(candidates: DataFrame, capacity_factor: float = 2) -> DataFrame:
    """Allocate containers greedily by profit, subject to each market's capacity per commodity.

    Capacity is `capacity_factor` times an even share of the commodity's containers.
    `forgone_profit` is the container's best offer minus its allocated profit.
    """
    offers = checkpoint(market_offers(candidates))
    best_profits = offers.groupBy("container_id", "commodity_type").agg(
        F.max("profit").alias("best")
    )
    container_counts = best_profits.groupBy("commodity_type").agg(
        F.count("*").alias("containers")
    )
    capacity = F.ceil(capacity_factor * F.col("containers") / F.col("markets")).alias(
        "room"
    )
    capacities = checkpoint(
        offers.groupBy("commodity_type")
        .agg(F.count_distinct("market_id").alias("markets"))
        .join(container_counts, "commodity_type")
        .select("commodity_type", capacity)
    )
    ranked_offers = _rank_offers(
        offers.join(capacities.where("room > 0"), "commodity_type")
    )
    num_partitions = shuffle_partitions(offers.sparkSession)
    with cached(
        ranked_offers.repartition(num_partitions, "container_id")
    ) as partitioned_offers:
        accepted = _find_accepted_offers(partitioned_offers)
    forgone_profit = F.round(F.col("best") - or_zero("profit"), 2)
    allocations = best_profits.join(
        accepted, ["container_id", "commodity_type"], "left"
    )
    return allocations.select(*_OFFER_COLUMNS, forgone_profit.alias("forgone_profit"))
