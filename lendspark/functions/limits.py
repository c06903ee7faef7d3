"""Per-ticker limits on the number of shares a book may lend."""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, least, lit


@dataclass(frozen=True)
class Limits:
    """Lending limits for a book. Defaults are the desk's standard settings."""

    total_inventory: int = 1_000_000
    cap_fraction: float = 0.2
    liquidity_fraction: float = 0.05

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not math.isfinite(value) or value < 0:
                raise ValueError(f"{name} must be finite and not negative, got {value}")
        if self.total_inventory != int(self.total_inventory):
            raise ValueError(
                f"total_inventory must be whole shares, got {self.total_inventory}"
            )

    def columns(self) -> dict[str, Column]:
        """Return the limits as literal columns matching the books table schema."""
        return {
            "total_inventory": lit(int(self.total_inventory)).cast("long"),
            "cap_fraction": lit(float(self.cap_fraction)),
            "liquidity_fraction": lit(float(self.liquidity_fraction)),
        }


def share_cap(fraction: Column | float, quantity: Column) -> Column:
    """Return a fraction of a quantity in whole shares: multiplied as doubles, rounded down, saturating on overflow."""
    return floor(quantity.cast("double") * fraction)


def allocate_within_budget(
    demand: Column, prior_demand: Column, budget: Column
) -> Column:
    """Return a candidate's demand, capped at the budget remaining after higher-priority candidates."""
    return greatest(least(demand, budget - prior_demand), lit(0))
