"""Position sizing and costs for a long trade. Percentage arguments are on a 0-100 scale."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Minimum risk per share, so that position size is still defined when the stop equals the entry price.
MIN_UNIT_RISK = 0.01


def unit_risk(entry_price: Column, stop_price: Column) -> Column:
    """Return the loss per share if the stop is hit, or null if either price is null."""
    stop_distance = entry_price - stop_price
    return when(stop_distance < MIN_UNIT_RISK, MIN_UNIT_RISK).otherwise(stop_distance)


def position_size(capital: Column, risk_pct: Column, risk_per_share: Column) -> Column:
    """Return the number of shares at which a stop-out loses ``risk_pct`` percent of the capital."""
    return capital * (risk_pct / 100) / risk_per_share


def reward_risk_ratio(
    entry_price: Column, exit_price: Column, risk_per_share: Column
) -> Column:
    """Return the profit at ``exit_price`` per unit of risk."""
    return (exit_price - entry_price) / risk_per_share


def total_cost(
    shares: Column, entry_price: Column, commission: Column, slippage_pct: Column
) -> Column:
    """Return the purchase notional plus one commission and slippage on the notional."""
    notional = shares * entry_price
    return notional + commission + notional * slippage_pct / 100
