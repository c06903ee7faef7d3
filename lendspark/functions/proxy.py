"""Proxy borrow rate, which assumes that volatile and rising stocks cost more to borrow."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, cos, lit, log, md5, sqrt, substring

from lendspark.functions.numeric import as_column

# Proxy formula parameters: weights, window lengths in bars and noise standard deviation.
VOLATILITY_WEIGHT = 0.05
MOMENTUM_WEIGHT = 0.03
VOLATILITY_BARS = 10
MOMENTUM_BARS = 5
NOISE_SD = 0.002


def base_rate(volatility: Column | str, momentum: Column | str) -> Column:
    """Return the proxy rate without noise. It is not clamped, so a falling price can make it negative."""
    return VOLATILITY_WEIGHT * as_column(volatility) + MOMENTUM_WEIGHT * as_column(
        momentum
    )


@dataclass(frozen=True)
class DeterministicNoise:
    """Gaussian noise derived deterministically from a row's key.

    ``randn`` depends on partitioning, so a retried task could change rates that were already
    used. Hashing the key gives a row the same sample in every run, and MD5 lets any SQL engine
    reproduce it.
    """

    noise_sd: float = NOISE_SD
    noise_seed: int = 42

    def draw(self, *key_cols: Column | str) -> Column:
        """Draw one sample per distinct key by applying the Box-Muller transform to two 32-bit words of its hash."""
        key_parts = [as_column(column).cast("string") for column in key_cols]
        digest = md5(concat_ws("|", lit(str(self.noise_seed)), *key_parts))
        u1, u2 = (
            (conv(substring(digest, start, 8), 16, 10).cast("long") + 0.5) / 2.0**32
            for start in (1, 9)
        )
        return self.noise_sd * sqrt(-2 * log(u1)) * cos(2 * math.pi * u2)
