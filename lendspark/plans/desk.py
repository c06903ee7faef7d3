"""Daily allocation jobs and their historical backtests."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendspark.functions.limits import Limits
from lendspark.functions.proxy import DeterministicNoise
from lendspark.operators import books, replay
from lendspark.operators.allocation import allocate
from lendspark.operators.calendar import Calendar
from lendspark.operators.features import (
    FEATURES,
    build_feature_rows,
    get_latest_features,
    part,
    split_by_position,
)
from lendspark.operators.liquidity import with_latest_liquidity, with_trailing_volume
from lendspark.operators.model import TreeSettings, score
from lendspark.operators.skew import GroupSizes
from lendspark.operators.versions import get_current_rates
from lendspark.plans import chain, files
from lendspark.plans.inputs import (
    load_baseline_predictions,
    load_daily_market,
    read_rate_loads,
)
from lendspark.plans.training import NEXT_DAY, SAME_DAY, ModelSpec, train_and_save
from lendspark.publishing import (
    publish_allocations,
    publish_market_and_rates,
    quarantine,
    report,
)
from lendspark.sources.filesystem import fingerprint
from lendspark.sources.models import load_model
from lendspark.sources.paths import resolve_current_path
from lendspark.sources.store import Store
from lendspark.sources.tables import read_table, get_table_path
from lendspark.workspace import new_temp_dir, materialize

ALLOCATION_COLUMNS = (
    "ticker",
    "rate_date",
    "predicted_rate",
    "avg_daily_volume",
    "allocation_shares",
)


def forecast_and_allocate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rates_path: str | None = None,
    market_path: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Run the daily job: score the latest date with the saved model, allocate inventory and write the output file."""
    scored_df = ModelSpec(
        spark, data_dir, model_dir, settings, rates_path=rates_path
    ).score_latest()
    predictions_df = with_latest_liquidity(
        scored_df, *load_daily_market(spark, data_dir, market_path)
    )
    with Store(spark, output_dir).transaction() as store:
        return publish_allocations(store, predictions_df, limits).select(
            *ALLOCATION_COLUMNS, "allocation_rank"
        )


def baseline_forecast_and_allocate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    market_path: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Allocate from market bars without a model, using each ticker's latest proxy rate as its forecast."""
    predictions_df = load_baseline_predictions(spark, data_dir, market_path)
    with Store(spark, output_dir).transaction() as store:
        return publish_allocations(store, predictions_df, limits).select(
            *ALLOCATION_COLUMNS
        )


def forecast_and_allocate_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run the firm-wide daily job: score each ticker once, then allocate every book from those predictions.

    Submissions are used only to determine which tickers a book holds. Writes ``allocations``.
    Candidates with an invalid book, no prediction or no volume are quarantined in ``rejects``.
    """
    prediction_cols = ["ticker", "predicted_rate", "avg_daily_volume"]
    scored_df = ModelSpec(spark, data_dir, model_dir, settings).score_latest()
    predictions_df = with_latest_liquidity(
        scored_df, *load_daily_market(spark, data_dir)
    ).select(*prediction_cols)
    submissions_df = read_table(spark, data_dir, "book_candidates").select(
        "book_id", "ticker"
    )
    candidates_df = GroupSizes.measure(submissions_df, ["ticker"]).lookup(
        submissions_df.distinct(), predictions_df
    )
    group_sizes = GroupSizes.measure(submissions_df, ["book_id"])
    screened_df = materialize(
        books.validate_candidates(
            candidates_df, read_table(spark, data_dir, "books"), group_sizes
        )
    )
    allocations_df = allocate(books.filter_accepted(screened_df), group_sizes)
    with Store(spark, output_dir).transaction() as store:
        rejects_df = books.filter_rejected(screened_df).select(
            "book_id", "ticker", "reason"
        )
        quarantine(
            store, "rejects", rejects_df.replace("bad_rate", "unscored", "reason")
        )
        return store.write(
            "allocations",
            allocations_df.select("book_id", *prediction_cols, "allocation_shares"),
        )


def bars_to_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    market_path: str | None = None,
    noise: DeterministicNoise = DeterministicNoise(),
    settings: TreeSettings = TreeSettings(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Run the end-to-end pipeline: derive proxy rates from vendor bars, train a model and write the allocation file.

    Each stage reads the previous stage's committed output. A restart skips stages that have
    already completed with the same input files and settings.
    """
    store = Store(spark, output_dir)

    def read_stored_rates() -> DataFrame:
        return store.read("rates").select(
            "ticker", col("bar_date").alias("rate_date"), "base_rate", "borrow_rate"
        )

    def ingest() -> None:
        publish_market_and_rates(
            store, *load_daily_market(spark, data_dir, market_path), noise
        )

    def train() -> None:
        train_and_save(
            store,
            split_by_position(build_feature_rows(read_stored_rates())),
            SAME_DAY,
            settings,
            keep_scores=False,
        )

    def score_and_allocate() -> None:
        rates_df = read_stored_rates()
        market_df = store.read("market")
        snapshot_df = get_latest_features(rates_df, Calendar.of(rates_df, "rate_date"))
        scored_df = score(load_model(store, SAME_DAY), snapshot_df).drop(*FEATURES)
        publish_allocations(
            store,
            with_latest_liquidity(
                scored_df, market_df, Calendar.of(market_df, "bar_date")
            ),
            limits,
        )

    checkpoint_key = [
        fingerprint(
            spark,
            resolve_current_path(
                spark, market_path or get_table_path(data_dir, "daily_bars")
            ),
        )
    ]
    for stage, options in (
        (ingest, noise),
        (train, settings),
        (score_and_allocate, limits),
    ):
        checkpoint_key = [*checkpoint_key, *astuple(options)]
        if (
            store.notes.get("completed_for", [])[: len(checkpoint_key)]
            != checkpoint_key
        ):
            with store.transaction():
                stage()
                store.notes["completed_for"] = checkpoint_key
    return store.read("allocations").select(
        "ticker",
        "rate_date",
        "base_rate",
        "borrow_rate",
        "predicted_rate",
        "avg_daily_volume",
        "allocation_shares",
    )


def requests_to_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    noise: DeterministicNoise = DeterministicNoise(),
    settings: TreeSettings = TreeSettings(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Chain the fetch, rate, training and allocation jobs to produce one allocation file per request.

    Each job writes to its own subdirectory of ``output_dir``. The ``paths`` report lists their output paths.
    """
    root_dir = output_dir or new_temp_dir(spark)
    fetch_dir, rates_dir, model_dir, allocator_dir = (
        f"{root_dir}/{job}" for job in ("fetch", "rate_job", "trainer", "allocator")
    )
    files.market_data_export(spark, data_dir, fetch_dir)
    paths = {"market_path": Store(spark, fetch_dir).path("market_csv")}
    rates_df = chain.derive_request_rates(spark, rates_dir, **paths, noise=noise)
    paths["rates_path"] = Store(spark, rates_dir).path("rates_csv")
    chain.train_on_rate_files(
        spark, model_dir, rates_path=paths["rates_path"], settings=settings
    )
    allocations_df = chain.allocate_requests(
        spark, allocator_dir, **paths, model_dir=model_dir, limits=limits
    )

    join_keys = ["request_id", "ticker", "rate_date"]
    base_rates_df = rates_df.withColumnRenamed("bar_date", "rate_date").select(
        *join_keys, "base_rate"
    )
    value_cols = [
        "base_rate",
        "borrow_rate",
        "predicted_rate",
        "avg_daily_volume",
        "allocation_shares",
    ]
    with Store(spark, root_dir).transaction() as store:
        allocations_csv_path = Store(spark, allocator_dir).path("allocations_csv")
        report(
            store,
            "paths",
            {**paths, "model_dir": model_dir, "allocations_csv": allocations_csv_path},
        )
        report(
            store,
            "held_out_accuracy",
            Store(spark, model_dir).notes["reports"]["held_out_accuracy"],
        )
        return store.write(
            "allocations",
            allocations_df.join(base_rates_df, join_keys).select(
                *join_keys, *value_cols
            ),
        )


def allocation_backtest(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Backtest the daily allocation on historical rates, comparing expected income with realized next-date income."""
    return replay.compute_daily_income(*_replay_loans(spark, data_dir, limits))


def rebalance_orders(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """List the loans to add and recall on each date to move from the previous allocation to the new one."""
    return replay.compute_loan_changes(*_replay_loans(spark, data_dir, limits))


def model_allocation_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Compare the next-day model's allocations with a perfect-foresight benchmark on each test date.

    Writes ``allocations`` and the daily ``income`` of both strategies.
    """
    spec = ModelSpec(spark, data_dir, model_dir, settings, NEXT_DAY)
    split_df = spec.split_rows()
    forecasts_df = score(spec.load(split_df), part(split_df, "test")).select(
        "rate_date", "ticker", "next_rate", "predicted_rate"
    )
    candidates_df = with_trailing_volume(
        forecasts_df, *load_daily_market(spark, data_dir), through=col("rate_date")
    )
    comparison_df = replay.compare_with_foresight(candidates_df, limits).select(
        "rate_date",
        "ticker",
        "next_rate",
        "avg_daily_volume",
        "predicted_rate",
        "model_shares",
        "foresight_shares",
    )
    with Store(spark, output_dir).transaction() as store:
        allocations_df = store.write("allocations", comparison_df)
        store.write("income", replay.foresight_income(allocations_df))
    return allocations_df


def _replay_loans(
    spark: SparkSession, data_dir: str, limits: Limits
) -> tuple[DataFrame, Calendar]:
    rate_loads_df = read_rate_loads(spark, data_dir)
    calendar = Calendar.of(rate_loads_df, "rate_date")
    rates_df = with_trailing_volume(
        get_current_rates(rate_loads_df),
        *load_daily_market(spark, data_dir),
        through=col("rate_date"),
    )
    return replay.allocate_daily_loans(rates_df, calendar, limits), calendar
