"""Project account values under return scenarios and fixed growth rates.

Returns are simple returns and values are not floored, so a path may reach zero or turn negative.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    product,
    when,
)

from lendspark.functions.metrics import quantiles
from lendspark.functions.numeric import finite_or_null
from lendspark.functions.running import running_max, running_product
from lendspark.operators.series import Series, number_rows
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import materialize

# Defaults for a missing capital or horizon, and the annual growth rates to project.
DEFAULT_CAPITAL = 100_000.0
DEFAULT_YEARS = 1
DEFAULT_GROWTH_PCTS = (5, 10, 15)
# The tail is the worst 5% of paths (1 in 20).
PATHS_PER_TAIL_PATH = 20
# Relative tolerance for counting a path as a loss, so that rounding errors are ignored.
LOSS_MARGIN = 1e-9


def resolve_start_values(accounts: DataFrame) -> DataFrame:
    """Return each account's start_value and horizon_years, using defaults for missing values."""
    return accounts.select(
        "account_id",
        coalesce(finite_or_null("capital"), lit(DEFAULT_CAPITAL)).alias("start_value"),
        coalesce("horizon_years", lit(DEFAULT_YEARS)).alias("horizon_years"),
    )


def project_fixed_growth(
    accounts: DataFrame, growth_pcts: Sequence[int] = DEFAULT_GROWTH_PCTS
) -> DataFrame:
    """Project each account's value at its horizon for each annual growth rate."""
    future_value = col("start_value") * F.pow(
        1 + col("growth_pct") / 100, "horizon_years"
    )
    return (
        resolve_start_values(accounts)
        .withColumn("growth_pct", explode(lit(list(growth_pcts))))
        .select(
            "account_id",
            "growth_pct",
            "start_value",
            "horizon_years",
            finite_or_null(future_value).alias("future_value"),
        )
    )


def compute_expected_values(accounts: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the mean final path value per account. Final values are products, so no sort is needed."""
    growth = when(bool_or(col("factor") == 0), 0.0).otherwise(product("factor"))
    paths = (
        _compute_growth_factors(returns)
        .groupBy("account_id", "scenario")
        .agg(growth.alias("growth"))
    )
    mean_growth = paths.groupBy("account_id").agg(
        count("*").alias("paths"), avg("growth").alias("growth")
    )
    account_growth = resolve_start_values(accounts).join(
        mean_growth, "account_id", "left"
    )
    return account_growth.select(
        "account_id",
        "start_value",
        coalesce("paths", lit(0)).alias("paths"),
        (col("start_value") * col("growth")).alias("expected_value"),
    )


def compute_path_values(accounts: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each path's value after every step, with the starting capital as step 0."""
    paths = _compound_returns(
        accounts, returns, GroupSizes.measure(returns, ["account_id"])
    )
    return paths.rows.select("account_id", "scenario", "step_no", "path_value")


def compute_percentile_bands(paths: DataFrame) -> DataFrame:
    """Compute the mean and approximate percentiles of ``compute_path_values`` output per account and step."""
    return (
        paths.filter(col("step_no") > 0)
        .groupBy("account_id", "step_no")
        .agg(
            count("*").alias("paths"),
            avg("path_value").alias("mean_value"),
            *quantiles("path_value", {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        )
    )


def compute_downside_risk(accounts: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each account's fraction of losing paths, lower-tail cutoff and mean, and maximum drawdown."""
    group_sizes = GroupSizes.measure(returns, ["account_id"])
    steps = (
        _compound_returns(accounts, returns, group_sizes)
        .running(peak=running_max("path_value"))
        .rows
    )
    paths = materialize(
        steps.groupBy("account_id", "scenario").agg(
            min_by("path_value", "step_no").alias("start_value"),
            max_by("path_value", "step_no").alias("final_value"),
            F.max(col("peak") - col("path_value")).alias("fall"),
        )
    )
    paths_with_count = group_sizes.lookup(
        paths, paths.groupBy("account_id").agg(count("*").alias("paths")), "inner"
    )
    ranked_paths = number_rows(
        paths_with_count, group_sizes, ["final_value", "scenario"], "place"
    )
    tail_value = when(
        col("place") <= ceil(col("paths") / PATHS_PER_TAIL_PATH), col("final_value")
    )
    is_loss = col("start_value") - col("final_value") > LOSS_MARGIN * F.abs(
        "start_value"
    )
    return ranked_paths.groupBy("account_id", "paths").agg(
        avg(is_loss.cast("int")).alias("loss_share"),
        F.max(tail_value).alias("tail_value"),
        avg(tail_value).alias("tail_mean"),
        F.max("fall").alias("worst_fall"),
    )


def _compute_growth_factors(
    returns: DataFrame, with_step_zero: bool = False
) -> DataFrame:
    """Return one row per step with its growth ``factor``, treating a missing return as zero."""
    steps = returns.filter(col("step_no") >= 1)
    if with_step_zero:
        steps = steps.withColumn("step_no", explode(array(lit(0), "step_no")))
    factor = 1 + coalesce(F.max(finite_or_null("period_return")), lit(0.0))
    return steps.groupBy("account_id", "scenario", "step_no").agg(
        factor.alias("factor")
    )


def _compound_returns(
    accounts: DataFrame, returns: DataFrame, group_sizes: GroupSizes
) -> Series:
    steps = group_sizes.lookup(
        _compute_growth_factors(returns, with_step_zero=True),
        resolve_start_values(accounts),
        "inner",
    )
    factor = when(col("step_no") == 0, col("start_value")).otherwise(col("factor"))
    factors = steps.select("account_id", "scenario", "step_no", factor.alias("factor"))
    paths = Series.of(factors, group_sizes.subdivide(returns, "scenario"), ["step_no"])
    return paths.running(path_value=running_product("factor"))
