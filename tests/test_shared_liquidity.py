"""Tests that the joint allocation satisfies all constraints and is within 1% of the exact optimum."""

import random
from collections import Counter, defaultdict

import pytest

from lendspark.operators import shared_liquidity
from lendspark.operators.rounding import round_preserving_totals
from lendspark.plans.books import shared_liquidity_allocation
from lendspark.plans.books_sql import CAPPED_CANDIDATES
from lendspark.plans.inputs import load_valid_candidates
from lendspark.sources.store import Store
from tests.support import deliver, make_timestamp, fetch_sql_rows


def get_market_limits(candidates):
    limits = defaultdict(int)
    for row in candidates:
        limits[row["ticker"]] = max(
            limits[row["ticker"]], int(0.05 * row["avg_daily_volume"])
        )
    return limits


def reference_optimal_income(candidates):
    """Compute the maximum income as a min-cost flow, augmenting along the most profitable path until none is left."""
    residual, edge_profit = defaultdict(int), {}

    def add_edge(tail, head, capacity, rate=0.0):
        residual[tail, head], edge_profit[tail, head], edge_profit[head, tail] = (
            capacity,
            rate,
            -rate,
        )

    for ticker, limit in get_market_limits(candidates).items():
        add_edge(("ticker", ticker), "sink", limit)
    for row in candidates:
        add_edge("source", row["book_id"], row["budget"])
        add_edge(
            row["book_id"],
            ("ticker", row["ticker"]),
            row["cap_shares"],
            row["predicted_rate"],
        )

    income = 0.0
    while True:
        best, improved = {"source": (0.0, ())}, True
        while improved:
            improved = False
            for (tail, head), rate in edge_profit.items():
                if (
                    residual[tail, head]
                    and tail in best
                    and best[tail][0] + rate > best.get(head, (-1e9,))[0] + 1e-13
                ):
                    best[head], improved = (
                        best[tail][0] + rate,
                        (*best[tail][1], (tail, head)),
                    ), True
        profit, path = best.get("sink", (0.0, ()))
        if profit <= 1e-13:
            return income
        shares = min(residual[edge] for edge in path)
        income += profit * shares
        for tail, head in path:
            residual[tail, head] -= shares
            residual[head, tail] += shares


def assert_optimal_allocation(spark, data_dir, output_dir):
    """Assert that the allocation is feasible and near-optimal, and return the shares by (book_id, ticker)."""
    candidates = fetch_sql_rows(data_dir, CAPPED_CANDIDATES)
    rows = {
        (row.book_id, row.ticker): row
        for row in shared_liquidity_allocation(
            spark, data_dir, str(output_dir)
        ).collect()
    }
    book_totals, ticker_totals = Counter(), Counter()
    assert len(rows) == len(candidates)
    for candidate in candidates:
        row = rows[candidate["book_id"], candidate["ticker"]]
        assert row.cap_shares == candidate["cap_shares"]
        assert (
            0
            <= row.allocation_shares
            <= (row.cap_shares if row.predicted_rate > 0 else 0)
        )
        book_totals[row.book_id] += row.allocation_shares
        ticker_totals[row.ticker] += row.allocation_shares
    assert all(
        book_totals[candidate["book_id"]] <= candidate["budget"]
        for candidate in candidates
    )
    assert all(
        ticker_totals[ticker] <= limit
        for ticker, limit in get_market_limits(candidates).items()
    )

    optimum = reference_optimal_income(candidates)
    assert (
        sum(row.predicted_rate * row.allocation_shares for row in rows.values())
        >= 0.99 * optimum
    )
    assert Store(spark, str(output_dir)).notes["reports"]["optimality"][
        "bound"
    ] >= optimum * (1 - 1e-9)
    return {key: row.allocation_shares for key, row in rows.items()}


def write_books(data_dir, inventory, candidates):
    """Write books and candidates such that each book's inventory and each ticker's market limit equal `inventory`."""
    deliver(
        data_dir,
        "books",
        [(book, inventory, 1.0, 1.0) for book in {book for book, _, _ in candidates}],
    )
    return deliver(
        data_dir,
        "book_candidates",
        [(*row, None, inventory * 20.0, make_timestamp()) for row in candidates],
    )


def test_allocation_is_near_optimal_on_sample_data(spark, small_data, tmp_path):
    assert_optimal_allocation(spark, small_data, tmp_path)


def test_allocation_is_near_optimal_on_edge_cases_with_split_groups(
    spark, awkward_data, as_if_huge, tmp_path
):
    assert_optimal_allocation(spark, awkward_data, tmp_path)


def test_contested_ticker_is_allocated_to_book_without_alternatives(spark, tmp_path):
    data_dir = write_books(
        tmp_path,
        10_000,
        [(1, "SCARCE", 0.011), (1, "OTHER", 0.01), (2, "SCARCE", 0.01)],
    )
    assert (
        assert_optimal_allocation(spark, data_dir, tmp_path / "out")[2, "SCARCE"]
        > 9_700
    )


def test_single_share_books_with_tied_rates_are_fully_allocated(spark, tmp_path):
    cyclic_candidates = [
        (book, f"T{(book * 3 + offset * 3) % 7}", 0.01)
        for book in range(7)
        for offset in (0, 1)
    ]
    assert (
        sum(
            assert_optimal_allocation(
                spark, write_books(tmp_path, 1, cyclic_candidates), tmp_path / "out"
            ).values()
        )
        == 7
    )


def test_thousands_of_single_share_books_are_rounded_jointly(spark, tmp_path):
    candidates = [
        (book, f"T{(book + offset) % 3000}", 0.01)
        for book in range(3000)
        for offset in (0, 701, 1499, 2311)
    ]
    rows = (
        shared_liquidity_allocation(spark, write_books(tmp_path, 1, candidates))
        .filter("allocation_shares > 0")
        .collect()
    )
    assert {row.allocation_shares for row in rows} == {1}
    assert (
        len({row.book_id for row in rows})
        == len({row.ticker for row in rows})
        == len(rows)
        >= 2970
    )


def test_stalled_search_raises_unless_accept_unproved_is_set(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(shared_liquidity, "STALL_STEPS", 1)
    data_dir = write_books(tmp_path, 100, [(1, "A", 0.02)])
    with pytest.raises(shared_liquidity.SearchStalledError):
        shared_liquidity.allocate_jointly(
            *load_valid_candidates(spark, data_dir), target_share=1.5
        )
    result = shared_liquidity.allocate_jointly(
        *load_valid_candidates(spark, data_dir), target_share=1.5, accept_unproved=True
    )
    assert result.rows.first().allocation_shares == 100 and "stalled" in caplog.text


def test_rounding_preserves_totals_within_one_share_without_reducing_income(spark):
    rng = random.Random(2)
    loans = [
        (book, f"T{ticker}", rng.random(), rng.randrange(20) / 4)
        for book in range(15)
        for ticker in range(9)
    ]
    schema = "book_id long, ticker string, predicted_rate double, shares double"
    rounded_rows = round_preserving_totals(
        spark.createDataFrame(loans, schema), digits=2
    ).collect()
    deltas = Counter()
    for (book, ticker, rate, original_shares), row in zip(
        loans, sorted(rounded_rows), strict=True
    ):
        for key in (book, ticker, (book, ticker)):
            deltas[key] += row.shares - original_shares
        deltas["income"] += rate * (row.shares - original_shares)
    assert deltas.pop("income") >= 0
    assert all(abs(delta) < 1 for delta in deltas.values())
