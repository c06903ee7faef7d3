"""Jobs that allocate each lending book's inventory using trader-submitted estimates."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import books
from lendspark.operators.allocation import allocate, binding_limit
from lendspark.operators.shared_liquidity import allocate_jointly
from lendspark.plans.inputs import load_screened_candidates, load_valid_candidates
from lendspark.publishing import quarantine, report
from lendspark.sources.store import Store
from lendspark.sources.tables import read_table
from lendspark.workspace import materialize


def allocate_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each book's shares across its tickers to maximize expected income within its limits.

    Writes ``allocations``. Invalid candidates are quarantined in ``rejects`` without failing the job.
    """
    screened_df, group_sizes = load_screened_candidates(spark, data_dir)
    screened_df = materialize(screened_df)
    allocations_df = allocate(
        books.filter_accepted(screened_df), group_sizes, ranked=True
    ).select(
        "book_id", "ticker", "predicted_rate", "allocation_shares", "allocation_rank"
    )
    with Store(spark, output_dir).transaction() as store:
        _quarantine_rejects(store, screened_df)
        return store.write("allocations", allocations_df)


def allocation_input_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write current candidates that fail validation to ``rejects``, with the rejection reason."""
    screened_df, _ = load_screened_candidates(spark, data_dir)
    with Store(spark, output_dir).transaction() as store:
        return _quarantine_rejects(store, screened_df)


def allocation_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocation with its concentration cap, liquidity cap and binding constraint."""
    limits_df = allocate(*load_valid_candidates(spark, data_dir)).withColumn(
        "limited_by", binding_limit()
    )
    return limits_df.select(
        "book_id",
        "ticker",
        "concentration_cap",
        "liquidity_cap",
        "allocation_shares",
        "limited_by",
    )


def allocation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate allocations by book: used and remaining inventory, expected income and marginal rate."""
    return books.compute_book_totals(
        allocate(*load_valid_candidates(spark, data_dir)),
        read_table(spark, data_dir, "books"),
    )


def allocate_without_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate using rates only, substituting the book's inventory for each ticker's volume."""
    allocations_df = allocate(
        *load_valid_candidates(spark, data_dir, "avg_daily_volume")
    )
    return allocations_df.select(
        "book_id", "ticker", "predicted_rate", "allocation_shares"
    )


def allocation_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's expected income over a grid of inventory levels and limits."""
    return books.sweep_limits(*load_valid_candidates(spark, data_dir))


def ticker_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate independent book allocations by ticker to show where the total exceeds the market limit."""
    return books.compute_crowding(allocate(*load_valid_candidates(spark, data_dir)))


def shared_liquidity_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    accept_unproved: bool = False
) -> DataFrame:
    """Allocate all books jointly under per-ticker market limits, to within 1% of the optimal firm-wide income.

    Writes ``allocations`` and reports the resulting income and a proven upper bound on the optimum.
    If the solver stalls before reaching that gap, the job fails and writes nothing, unless ``accept_unproved`` is set.
    """
    result = allocate_jointly(
        *load_valid_candidates(spark, data_dir), accept_unproved=accept_unproved
    )
    with Store(spark, output_dir).transaction() as store:
        report(
            store,
            "optimality",
            {
                "income": result.income,
                "bound": result.income_bound,
                "steps": result.steps,
            },
        )
        return store.write("allocations", result.rows)


def _quarantine_rejects(store: Store, screened_df: DataFrame) -> DataFrame:
    return quarantine(
        store,
        "rejects",
        books.filter_rejected(screened_df).select(
            "book_id", "ticker", "submitted_at", "reason"
        ),
    )
