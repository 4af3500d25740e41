"""Market profit formulas for a shipment, net of in-transit spoilage and freight cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlane.functions.numeric import (
    Value,
    column,
    or_zero,
    safe_divide,
    strict_greatest,
    strict_least,
)
from coldlane.functions.spoilage import life_used_pct


def transit_hours(distance_km: Value, speed_kmh: Value) -> Column:
    """Return the transit time in hours, or null if the speed is zero."""
    return safe_divide(distance_km, speed_kmh)


def arrival_spoilage(
    spoiled_pct: Value, hours: Value, shelf_life_hours: Value
) -> Column:
    """Return the spoilage percentage after an additional `hours`, capped at 100."""
    return strict_least(
        100.0, column(spoiled_pct) + life_used_pct(hours, shelf_life_hours)
    )


def effective_yield(spoiled_pct: Value) -> Column:
    """Return the fraction of a shipment that can still be sold."""
    return strict_greatest(0.0, 1 - column(spoiled_pct) / 100)


def revenue(price: Value, sellable_fraction: Value, quantity: Value) -> Column:
    """Return the revenue from the sellable fraction of a shipment."""
    return column(price) * column(sellable_fraction) * column(quantity)


def transport_cost(distance_km: Value, rate: Value, quantity: Value) -> Column:
    """Return the freight cost, charged on the full quantity regardless of spoilage."""
    return column(distance_km) * column(rate) * column(quantity)


def market_profit(gross_revenue: Value, cost: Value) -> Column:
    """Return revenue minus freight cost. The result can be negative."""
    return column(gross_revenue) - column(cost)


def arbitrage_gain(best_profit: Value, origin_profit: Value) -> Column:
    """Return the best profit minus the origin profit (0 if null), to two decimal places."""
    return F.round(column(best_profit) - or_zero(origin_profit), 2)
