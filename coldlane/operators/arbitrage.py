"""Find each container's most profitable market, net of in-transit spoilage and freight costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions import trade
from coldlane.functions.geo import haversine_km
from coldlane.functions.numeric import or_false, or_zero
from coldlane.operators.rows import repeat_rows
from coldlane.operators.sequences import RunningAggregate, Sequences
from coldlane.schemas import MARKETS
from coldlane.session import checkpoint, shuffle_partitions

HEADLINE_COLUMNS = (
    "container_id",
    "risk_level",
    "spoilage_pct",
    "recommended_market",
    "estimated_profit",
)

RANKING_COLUMNS = (
    "container_id",
    "profit_rank",
    "market_id",
    "quantity_units",
    "is_origin",
    "distance_km",
    "transit_hours",
    "arrival_spoilage_pct",
    "effective_yield",
    "revenue",
    "transport_cost",
    "profit",
)

# A container should have one metadata row. Containers above this limit are treated as skewed
# keys and ranked in slices.
MAX_LOADS_PER_WINDOW = 100


def attach_metadata(spoilage: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add quantity and origin market, dropping containers without metadata.

    The subsequent market join fans out each load, so repartition even if the input is small.
    The sort-merge join leaves rows sorted by container, so selecting the best candidate needs
    no further shuffle or sort.
    """
    partitioned = spoilage.repartition(
        shuffle_partitions(spoilage.sparkSession), "container_id"
    )
    return partitioned.join(metadata.hint("merge"), "container_id")


def candidate_markets(loads: DataFrame, markets: DataFrame) -> DataFrame:
    """Join each load to every market for its commodity, at any distance, and add `distance_km`.

    `market_order` ranks a commodity's market rows by all their columns, providing a single
    integer tiebreaker for equal profits.
    """
    market_window = Window.partitionBy("commodity_type").orderBy(
        *map(F.asc_nulls_last, MARKETS.names)
    )
    ranked_markets = markets.withColumn(
        "market_order", F.dense_rank().over(market_window)
    )
    distance = haversine_km("current_gps_lat", "current_gps_lon", "gps_lat", "gps_lon")
    return loads.join(ranked_markets, "commodity_type").withColumn(
        "distance_km", distance
    )


def price_candidates(candidates: DataFrame) -> DataFrame:
    """Add unrounded transit, spoilage, cost and profit metrics, or null where not computable."""
    transit = trade.transit_hours("distance_km", "avg_transport_speed_kmh")
    spoilage = trade.arrival_spoilage(
        "spoilage_pct", "transit_hours", "remaining_shelf_life_hours"
    )
    cost = trade.transport_cost(
        "distance_km", "transport_cost_per_unit_per_km", "quantity_units"
    )
    is_origin = or_false(F.col("market_id") == F.col("origin_market_id"))
    return (
        candidates.withColumns(
            {"transit_hours": transit, "transport_cost": cost, "is_origin": is_origin}
        )
        .withColumn("arrival_spoilage_pct", spoilage)
        .withColumn("effective_yield", trade.effective_yield("arrival_spoilage_pct"))
        .withColumn(
            "revenue",
            trade.revenue("price_per_unit", "effective_yield", "quantity_units"),
        )
        .withColumn("profit", trade.market_profit("revenue", "transport_cost"))
    )


def build_priced_candidates(
    spoilage: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Build and price all candidate container-market pairs."""
    return price_candidates(
        candidate_markets(attach_metadata(spoilage, metadata), markets)
    )


def prune_dominated_loads(metadata: DataFrame) -> DataFrame:
    """Keep only the minimum and maximum quantity per container and origin market.

    Profit is proportional to quantity, so only these rows can maximize it at any market.
    Dropping the rest limits join fan-out from duplicate metadata rows.
    """
    quantity_bounds = F.array_distinct(
        F.array(F.min("quantity_units"), F.max("quantity_units"))
    )
    return (
        metadata.groupBy("container_id", "origin_market_id")
        .agg(quantity_bounds.alias("quantity_units"))
        .withColumn("quantity_units", F.explode("quantity_units"))
    )


def preference() -> Column:
    """Return a sort key that orders candidates by descending profit, nulls last."""
    return F.struct(
        F.isnull("profit").alias("no_profit"),
        (-F.col("profit")).alias("loss"),
        "market_order",
        F.isnull("quantity_units").alias("no_quantity"),
        "quantity_units",
        (~F.col("is_origin")).alias("is_diverted"),
    )


def origin_baseline() -> Column:
    """Return an aggregate expression for profit at the origin market, accounting for transit."""
    return F.max(F.when(F.col("is_origin"), F.col("profit")))


def best_market(candidates: DataFrame, *group_cols: str) -> DataFrame:
    """Return the recommended market per container and any additional `group_cols`.

    A single aggregation finds both the best candidate and the origin profit, avoiding a ranking
    window and a self-join. The recommended market may have a negative profit.
    """
    details = F.struct(
        "risk_level",
        "spoilage_pct",
        "commodity_type",
        "market_name",
        *RANKING_COLUMNS[2:],
    )
    best_candidates = candidates.groupBy("container_id", *group_cols).agg(
        F.min_by(details, preference()).alias("best"),
        origin_baseline().alias("origin_profit"),
    )
    return best_candidates.select(
        "container_id",
        *group_cols,
        "best.risk_level",
        "best.spoilage_pct",
        F.col("best.market_name").alias("recommended_market"),
        trade.arbitrage_gain("best.profit", "origin_profit").alias("estimated_profit"),
        "best.commodity_type",
        F.col("best.market_id").alias("recommended_market_id"),
        F.round("best.distance_km", 1).alias("distance_to_market_km"),
        F.round("best.transit_hours", 1).alias("transit_hours"),
        F.round("best.arrival_spoilage_pct", 2).alias(
            "projected_spoilage_pct_at_arrival"
        ),
        F.round("best.effective_yield", 3).alias("effective_yield"),
        F.round("best.revenue", 2).alias("projected_revenue"),
        F.round("best.transport_cost", 2).alias("projected_transport_cost"),
        F.round("best.profit", 2).alias("recommended_market_profit"),
        F.round(or_zero("origin_profit"), 2).alias("origin_sell_now_profit"),
    )


def spoilage_arbitrage(
    spoilage: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return each container's most profitable market and the gain over selling at its origin."""
    return best_market(
        build_priced_candidates(spoilage, prune_dominated_loads(metadata), markets)
    )


def order_by_gain(recommendations: DataFrame) -> DataFrame:
    """Sort recommendations by descending `estimated_profit`, nulls last."""
    return recommendations.orderBy(
        F.desc_nulls_last("estimated_profit"), "container_id"
    )


def rank_markets(candidates: DataFrame) -> DataFrame:
    """Add `profit_rank` within each container, where rank 1 is the recommended market."""
    rank_window = Window.partitionBy("container_id").orderBy(preference())
    return candidates.withColumn("profit_rank", F.row_number().over(rank_window))


def _rank_markets_sliced(candidates: DataFrame) -> DataFrame:
    """Compute `rank_markets` in slices for containers with too many candidates for one task."""
    sequences = Sequences.of(
        candidates.withColumn("preference", preference()),
        ["container_id"],
        ["preference", *RANKING_COLUMNS[2:]],
        F.count("*").alias("copies"),
    ).with_running(ahead=RunningAggregate(F.sum, "copies", inclusive=False))
    rank = (or_zero("ahead") + F.col("copy_no")).cast("int")
    return repeat_rows(sequences.rows, F.col("copies")).withColumn("profit_rank", rank)


def market_ranking(
    spoilage: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return all ranked candidates per container so that recommendations can be audited.

    Duplicate metadata and market rows fan out as in a plain join. Skewed containers are
    repartitioned and ranked separately, adding no overhead for the others.
    """
    load_counts = metadata.groupBy("container_id").agg(F.count("*").alias("loads"))
    fleet = checkpoint(spoilage.join(load_counts, "container_id"))
    is_skewed = F.col("loads") > MAX_LOADS_PER_WINDOW
    regular_ranking = rank_markets(
        build_priced_candidates(fleet.where(~is_skewed), metadata, markets)
    )
    skewed_loads = fleet.where(is_skewed).join(metadata, "container_id")
    partitioned = checkpoint(
        skewed_loads.repartition(shuffle_partitions(spoilage.sparkSession))
    )
    skewed_ranking = _rank_markets_sliced(
        price_candidates(candidate_markets(partitioned, markets))
    )
    return regular_ranking.select(*RANKING_COLUMNS).union(
        skewed_ranking.select(*RANKING_COLUMNS)
    )
