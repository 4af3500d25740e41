"""Planning analyses for recommendations: deadlines, value at risk, scenarios and backtests."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import utc_date
from coldlane.functions.geo import haversine_km
from coldlane.functions.numeric import is_finite, or_zero
from coldlane.functions.spoilage import URGENT_RISK_LEVELS
from coldlane.functions.trade import transit_hours
from coldlane.operators import arbitrage
from coldlane.operators.spoilage import (
    attach_profile,
    with_spoilage,
    with_spoilage_if_profiled,
)
from coldlane.operators.state import (
    TOTAL_AGGREGATES,
    merge_totals,
    reading_totals,
    with_state,
)


def rescue_deadlines(spoilage: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each load's remaining hours and the markets it can reach before it fully spoils.

    If a market has multiple listings, the one with the shortest transit time is used.
    """
    shelf_life = F.col("remaining_shelf_life_hours")
    loads = spoilage.where(shelf_life > 0).withColumn(
        "hours_left", F.greatest(shelf_life - F.col("hours_elapsed"), F.lit(0.0))
    )
    valid_markets = markets.dropna(subset=["market_id", "gps_lat", "gps_lon"]).where(
        F.col("avg_transport_speed_kmh") > 0
    )
    distance = haversine_km("current_gps_lat", "current_gps_lon", "gps_lat", "gps_lon")
    load_key = ("container_id", "risk_level", "hours_left")
    transit_times = (
        loads.join(valid_markets, "commodity_type", "left")
        .groupBy(*load_key, "market_id")
        .agg(F.min(transit_hours(distance, "avg_transport_speed_kmh")).alias("hours"))
    )
    fastest = F.min(F.when(F.isnotnull("hours"), F.struct("hours", "market_id")))
    return transit_times.groupBy(*load_key).agg(
        F.count_if(F.col("hours") <= F.col("hours_left")).alias("reachable_markets"),
        fastest["market_id"].alias("fastest_market_id"),
        fastest["hours"].alias("fastest_transit_hours"),
    )


def cargo_value_at_risk(
    spoilage: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Roll up cargo and spoiled value by commodity and risk level, with subtotals and a total.

    A load is valued at its commodity's mean market price.
    """
    quantities = metadata.groupBy("container_id").agg(
        F.max("quantity_units").alias("quantity")
    )
    prices = markets.groupBy("commodity_type").agg(
        F.avg("price_per_unit").alias("price")
    )
    value = F.col("quantity") * F.col("price")
    scope = (
        F.when(F.grouping("commodity_type") == 1, "fleet")
        .when(F.grouping("risk_level") == 1, "commodity")
        .otherwise("risk")
    )
    totals = (
        spoilage.join(quantities, "container_id", "left")
        .join(prices, "commodity_type", "left")
        .rollup("commodity_type", "risk_level")
        .agg(
            scope.alias("scope"),
            F.count("*").alias("containers"),
            F.count_if(value.isNull()).alias("unvalued_containers"),
            or_zero(F.sum(value)).alias("cargo_value"),
            or_zero(F.sum(value * F.col("spoilage_pct") / 100)).alias("spoiled_value"),
        )
    )
    return totals.select("scope", *totals.drop("scope").columns)


def market_inflows(recommendations: DataFrame) -> DataFrame:
    """Aggregate inflows per market and commodity, assuming every recommendation is followed."""
    inflows = (
        recommendations.where(F.isnotnull("estimated_profit"))
        .groupBy("commodity_type", "recommended_market_id")
        .agg(
            F.count("*").alias("containers"),
            F.count_if(F.col("estimated_profit") > 0).alias("gaining_containers"),
            F.count_if(F.col("risk_level").isin(*URGENT_RISK_LEVELS)).alias(
                "urgent_containers"
            ),
            F.sum("projected_revenue").alias("total_revenue"),
            F.sum("projected_transport_cost").alias("total_transport_cost"),
            F.sum("estimated_profit").alias("total_gain"),
        )
    )
    commodity_total = F.sum("containers").over(Window.partitionBy("commodity_type"))
    return inflows.withColumn("commodity_share", F.col("containers") / commodity_total)


def arbitrage_scenarios(
    state: DataFrame,
    profiles: DataFrame,
    metadata: DataFrame,
    markets: DataFrame,
    delays_hours: Sequence[int] = (0, 24, 72),
    freight_factors: Sequence[int] = (1, 2),
) -> DataFrame:
    """Compute the recommendation for each combination of dispatch delay and freight cost factor.

    `market_changed` uses the first combination as the baseline. The state is fanned out after
    aggregation, so the readings are scanned once for all scenarios.
    """
    scenario_key = ("delay_hours", "freight_factor")
    scenarios = [
        F.struct(
            F.lit(delay).alias("delay_hours"), F.lit(factor).alias("freight_factor")
        )
        for delay, factor in product(delays_hours, freight_factors)
    ]
    delayed = state.select("*", F.inline(F.array(*scenarios))).withColumn(
        "hours_elapsed", F.col("hours_elapsed") + F.col("delay_hours")
    )
    loads = arbitrage.attach_metadata(
        with_spoilage(attach_profile(delayed, profiles)),
        arbitrage.prune_dominated_loads(metadata),
    )
    rate_col = "transport_cost_per_unit_per_km"
    candidates = arbitrage.candidate_markets(loads, markets).withColumn(
        rate_col, F.col(rate_col) * F.col("freight_factor")
    )
    best_markets = arbitrage.best_market(
        arbitrage.price_candidates(candidates), *scenario_key
    )
    market = F.col("recommended_market_id")
    baseline_market = F.max(
        F.when(F.struct(*scenario_key) == scenarios[0], market)
    ).over(Window.partitionBy("container_id"))
    return best_markets.select(
        "container_id",
        *scenario_key,
        "spoilage_pct",
        "risk_level",
        market,
        "recommended_market_profit",
        (~market.eqNullSafe(baseline_market)).alias("market_changed"),
    )


def recommendation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the containers added, removed or redirected between two sets of recommendations."""

    def pack_join_side(recommendations: DataFrame, name: str) -> DataFrame:
        choice = F.struct(
            F.col("recommended_market_id").alias("market_id"),
            F.col("recommended_market_profit").alias("profit"),
        )
        return recommendations.select("container_id", choice.alias(name))

    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~F.equal_null("old.market_id", "new.market_id"), "redirected")
    )
    joined = pack_join_side(old, "old").join(
        pack_join_side(new, "new"), "container_id", "full"
    )
    return joined.select(
        "container_id",
        change.alias("change"),
        F.col("old.market_id").alias("old_market_id"),
        F.col("new.market_id").alias("new_market_id"),
        F.col("old.profit").alias("old_profit"),
        F.col("new.profit").alias("new_profit"),
    ).where(F.isnotnull("change"))


def recommendation_backtest(
    readings: DataFrame, profiles: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute the recommendation as of the end of each day on which a container reported.

    Readings are pre-aggregated to daily totals, so a window holds at most one row per day.
    """
    by_day = Window.partitionBy("container_id").orderBy("as_of_date")
    dated_totals = reading_totals(readings).withColumn(
        "as_of_date", utc_date("timestamp")
    )
    running_totals = merge_totals(dated_totals, "as_of_date").withColumns(
        {name: agg_fn(name).over(by_day) for name, agg_fn in TOTAL_AGGREGATES.items()}
    )
    spoilage = with_spoilage(attach_profile(with_state(running_totals), profiles))
    candidates = arbitrage.build_priced_candidates(
        spoilage, arbitrage.prune_dominated_loads(metadata), markets
    )
    profit = F.col("recommended_market_profit")
    return arbitrage.best_market(candidates, "as_of_date").select(
        "container_id",
        "as_of_date",
        "commodity_type",
        "spoilage_pct",
        "risk_level",
        "recommended_market_id",
        profit,
        F.round(profit - F.lag(profit).over(by_day), 2).alias("profit_change"),
    )


def best_city_price(
    state: DataFrame, profiles: DataFrame, city_prices: DataFrame
) -> DataFrame:
    """Return the highest-priced city for each container's cargo. No GPS position is required."""
    best_quote = F.min(F.struct(-F.col("price"), "city"))
    quotes = (
        city_prices.dropna(subset=["city", "commodity"])
        .where(is_finite("price"))
        .groupBy(F.col("commodity").alias("commodity_type"))
        .agg(
            best_quote["city"].alias("best_city"),
            F.max("price").alias("best_price"),
            F.count_distinct("city").alias("quoted_cities"),
        )
    )
    quoted = with_spoilage_if_profiled(state, profiles).join(quotes, "commodity_type")
    net_price = F.col("best_price") * (1 - F.col("spoilage_pct") / 100)
    return quoted.select(
        "container_id", *quotes.columns, net_price.alias("price_after_spoilage")
    )
