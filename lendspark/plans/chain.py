"""Jobs downstream of the market data fetch. Each reads the output paths reported by upstream jobs.

    market_data_export -> derive_request_rates -> train_on_rate_files -> allocate_requests

Requests are processed independently, except that one model is trained on all of them. The training and
allocation jobs also accept the outputs of ``load_market_and_rates``, treated as a single request with ID 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lpad

from lendspark.functions.limits import Limits
from lendspark.functions.proxy import DeterministicNoise
from lendspark.operators.features import FEATURES, build_feature_rows, split_by_position
from lendspark.operators.liquidity import compute_volumes_by_market
from lendspark.operators.model import TreeSettings, score
from lendspark.operators.skew import GroupSizes
from lendspark.operators.versions import deduplicate_latest
from lendspark.plans.inputs import load_bars_by_request, load_rates_by_request
from lendspark.plans.training import SAME_DAY, train_and_save
from lendspark.publishing import publish_allocations, publish_request_rates
from lendspark.sources.market_csv import REQUEST_ID_COLUMN, validate_market_header
from lendspark.sources.models import load_model, resolve_model_store
from lendspark.sources.store import Store
from lendspark.workspace import materialize


def derive_request_rates(
    spark: SparkSession,
    output_dir: str,
    *,
    market_path: str,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Derive ``rates`` from the fetched market files and write one sorted CSV per request under ``rates_csv``."""
    validate_market_header(spark, market_path)
    with Store(spark, output_dir).transaction() as store:
        return publish_request_rates(store, market_path, noise)


def train_on_rate_files(
    spark: SparkSession,
    output_dir: str,
    *,
    rates_path: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train and save a single same-day ``model`` on stored rates, ordered by request, ticker and date.

    Holds out the last 20% of the feature rows, reports accuracy on them and returns them.
    """
    split_df = split_by_position(_load_feature_rows(spark, rates_path))
    with Store(spark, output_dir).transaction() as store:
        return _restore_original_tickers(
            train_and_save(store, split_df, SAME_DAY, settings)[1]
        )


def allocate_requests(
    spark: SparkSession,
    output_dir: str,
    *,
    market_path: str,
    rates_path: str,
    model_dir: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Score each request's latest feature date with a saved model and allocate the request as a separate book.

    Writes ``allocations`` and one CSV per request under ``allocations_csv``.
    """
    model_store = resolve_model_store(spark, model_dir)
    if not model_store.revision:
        raise FileNotFoundError(f"no trainer has written to {model_dir}")
    latest_df = materialize(
        deduplicate_latest(
            _load_feature_rows(spark, rates_path), ["ticker"], "rate_date"
        )
    )
    max_dates_df = latest_df.groupBy(REQUEST_ID_COLUMN).agg(
        F.max("rate_date").alias("rate_date")
    )
    snapshots_df = GroupSizes.measure(latest_df, [REQUEST_ID_COLUMN]).lookup(
        latest_df, max_dates_df, "left_semi", also_on=["rate_date"]
    )
    scored_df = _restore_original_tickers(
        score(load_model(model_store, SAME_DAY), snapshots_df).drop(*FEATURES)
    )
    volumes_df = compute_volumes_by_market(
        load_bars_by_request(spark, market_path), REQUEST_ID_COLUMN
    )
    predictions_df = scored_df.join(volumes_df, [REQUEST_ID_COLUMN, "ticker"], "left")
    with Store(spark, output_dir).transaction() as store:
        return publish_allocations(
            store, predictions_df, limits, books=[REQUEST_ID_COLUMN]
        )


def _load_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    """Build feature rows with ``ticker`` prefixed by the request ID, encoded to preserve numeric sort order."""
    series_key = concat(
        lpad(F.hex(col(REQUEST_ID_COLUMN).bitwiseXOR(-(2**63))), 16, "0"), "own_ticker"
    )
    rates_df = load_rates_by_request(spark, path).withColumnRenamed(
        "ticker", "own_ticker"
    )
    return build_feature_rows(rates_df.withColumn("ticker", series_key))


def _restore_original_tickers(df: DataFrame) -> DataFrame:
    return df.withColumn("ticker", col("own_ticker")).drop("own_ticker")
