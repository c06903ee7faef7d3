"""Jobs that project account values under the risk team's scenarios and at fixed growth rates."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import scenarios
from lendspark.sources.tables import read_table


def scenario_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's expected final value across its scenarios, weighting all paths equally."""
    return scenarios.compute_expected_values(
        *_load_accounts_and_returns(spark, data_dir)
    )


def what_if_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each account's value at its horizon with annual growth of 5, 10 and 15 percent."""
    return scenarios.project_fixed_growth(read_table(spark, data_dir, "accounts"))


def compound_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each account's capital monthly under each of its scenarios."""
    return scenarios.compute_path_values(*_load_accounts_and_returns(spark, data_dir))


def scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's downside risk: probability of loss, worst 5 percent of outcomes and maximum drawdown."""
    return scenarios.compute_downside_risk(*_load_accounts_and_returns(spark, data_dir))


def scenario_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile bands of value per account and month, as an alternative to plotting every path."""
    return scenarios.compute_percentile_bands(compound_paths(spark, data_dir))


def _load_accounts_and_returns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "accounts"), read_table(
        spark, data_dir, "scenario_returns"
    )
