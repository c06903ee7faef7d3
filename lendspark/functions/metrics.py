"""Aggregate expressions for forecast metrics and distribution statistics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from lendspark.functions.numeric import as_column

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def mse(actual: Column | str, forecast: Column | str) -> Column:
    """Return the mean squared error."""
    error = as_column(actual) - as_column(forecast)
    return avg(error * error)


def rmse(actual: Column | str, forecast: Column | str) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(actual, forecast))


def variance(value: Column | str) -> Column:
    """Return the population variance, or null if all values are equal, regardless of floating-point error."""
    return when(F.min(value) < F.max(value), var_pop(value))


def r2(actual: Column | str, forecast: Column | str) -> Column:
    """Return the coefficient of determination (R-squared), or null if the actual values are constant."""
    return 1 - try_divide(mse(actual, forecast), variance(actual))


def quantiles(value: Column | str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return one named approximate quantile per probability, all computed from a single mergeable sketch."""
    estimates = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
