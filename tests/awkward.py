"""Small synthetic input tables in which nearly every row is an edge case."""

import random
from datetime import date

from tests.support import day, deliver, make_timestamp

NAN, INF = float("nan"), float("inf")
MAX_INT64 = 2**63 - 1
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# The last two tickers sort in opposite orders under UTF-8 and UTF-16.
TICKERS = [
    "HOT",
    "hot",
    "A_B",
    "BRK.B",
    " PAD ",
    "",
    'Q,"X";%2C\n\r',
    "X_Close",
    "Ａ",
    "\U0001f4c8",
]
MARKET_DAYS = [offset for offset in range(130) if day(offset).weekday() < 5]

MARKET_CSV_TEXTS = [
    None,
    "",
    BOM,
    "\n",
    "Date",
    "Date\n2025-01-02\n\n",
    "date,HOT_Close\n2025-01-02,1\n",
    "Date,HOT_Close,HOT_Close\n2025-01-02,1,2\n",
    f"{BOM}{BOM}Date,HOT_Close\n2025-01-02,1\n",
    f"{BOM}Date,HOT_Close,HOT_Volume\r\n2025-01-02,1.5,10\r\n\r\n2025-01-03,2.5,20\r",
    "A_B_Volume,Date,Note,A_B_Close,_Close,LONE_Volume\n7,2024-12-30,x,.5,5.,n/a\n8,2024-12-30,y,+1e2,-1E-2,\n",
    "Date,X_Close_Close\n2025-02-30,1\n2025-1-02,1\n0000-01-01,1\n 2025-01-02,1\n2025-01-02\n2025-01-02,1,2\n",
    "Date,BRK.B_Close\n2025-01-06,1e999\n2025-01-03,NaN\n2025-01-07, 1\n2025-01-08,1d\n2025-01-09,1\r2\n2025-01-09,3",
]
RATE_CSV_TEXTS = [
    None,
    "",
    "Date,Ticker\n2025-01-02,HOT\n",
    "Date,Ticker,Ticker,SyntheticBorrowRate\n2025-01-02,HOT,HOT,1\n",
    f"{BOM}Ticker,Desk,SyntheticBorrowRate,Date\r\nHOT,x,-2e-05,2025-01-02\r\n,x,1,2025-01-02\r\n hot,x,,2025-01-02",
    "Date,Ticker,SyntheticBorrowRate\n2025-01-02,HOT,inf\n2025-01-02,HOT,inf\n\n2025-13-02,HOT,1\n2025-01-03,HOT\n",
]


def generate_edge_case_tables(seed=0):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "daily_bars": _generate_daily_bars(rng),
        "intraday_bars": _generate_intraday_bars(rng),
        "rate_history": _generate_rate_history(rng),
        "market_files": _build_archive_rows(
            [
                *MARKET_CSV_TEXTS,
                _generate_long_market_csv(rng),
                _generate_long_market_csv(rng),
            ]
        ),
        "rate_files": _build_archive_rows(RATE_CSV_TEXTS),
        "fetch_requests": [
            (1, None, None),
            (2, [], 12),
            (3, [*TICKERS, None, "HOT", "UNKNOWN"], 1),
            (4, ["UNKNOWN"], 12),
            (5, ["HOT"], 0),
            (6, ["HOT"], -3),
            (-7, ["AAA", "hot", "zzz"], 2**31 - 1),
        ],
        "watchlist": [("HOT",), ("BRK.B",), ("UNKNOWN",)],
        "books": [
            (1, None, None, None),
            (2, 100, 0.29, 1.0),
            (3, 0, 0.0, 0.0),
            (4, -1, 0.2, 0.05),
            (5, 1000, NAN, 0.05),
            (6, 1000, 0.2, INF),
            (7, MAX_INT64, 0.4, 1e300),
            (8, 5_000_000_000, 3.0, 0.5),
            (9, 1000, 0.2, 0.05),
        ],
        "book_candidates": _generate_book_candidates(rng),
        "accounts": [
            (1, 250_000.0, 3),
            (2, None, None),
            (3, NAN, 0),
            (4, -100.0, -2),
            (5, 0.0, 10**6),
            (6, 1.0, 1),
        ],
        "trade_plans": _generate_trade_plans(rng),
        "scenario_returns": _generate_scenario_returns(rng),
    }


def write_edge_case_tables(data_dir, seed=0):
    """Write all input tables to ``data_dir`` and return its path."""
    for name, rows in generate_edge_case_tables(seed).items():
        deliver(data_dir, name, rows)
    return str(data_dir)


def _maybe_inject_edge_case(rng, default, *edge_cases, share=0.1):
    return rng.choice(edge_cases) if rng.random() < share else default


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_price(rng, share=0.1):
    return _maybe_inject_edge_case(
        rng,
        round(rng.uniform(90, 110), 2),
        None,
        None,
        NAN,
        INF,
        0.0,
        -5.0,
        share=share,
    )


def _generate_daily_bars(rng):
    """Generate early, late and revised bars for newly listed, illiquid and halted tickers, plus one sentinel date."""
    trading_schedules = [
        MARKET_DAYS,
        MARKET_DAYS[:30],
        MARKET_DAYS[70:],
        MARKET_DAYS[::17],
        MARKET_DAYS[:5] + MARKET_DAYS[-3:],
    ]
    rows = [("NEVER", date(1, 1, 1), None, None, None, None, None, make_timestamp())]
    for index, ticker in enumerate(TICKERS):
        for offset in trading_schedules[index % len(trading_schedules)]:
            for delay in rng.sample(
                [0, 0, 0, 0, -2, 1, 3, 40],
                _maybe_inject_edge_case(rng, 1, 2, 3, share=0.3),
            ):
                fetched_at = make_timestamp(
                    min(offset + delay, 129), 80_000 + len(rows)
                )
                volume = _maybe_inject_edge_case(
                    rng, rng.randrange(9_000_000), None, -1, 0
                )
                rows.append(
                    (
                        ticker,
                        day(offset),
                        100.0,
                        _random_price(rng),
                        _random_price(rng),
                        _random_price(rng),
                        volume,
                        fetched_at,
                    )
                )
    rows += [
        ("FLAT", day(offset), 0.1, 0.1, 0.1, 0.1, -7, make_timestamp(offset, 80_000))
        for offset in MARKET_DAYS
    ]
    rows += [
        (
            "HOT",
            day(20),
            1.0,
            1.0,
            1.0,
            _random_price(rng),
            revision % 3,
            make_timestamp(20, revision * 7),
        )
        for revision in range(300)
    ]
    rows += [("NEW", day(101), 1.0, 1.0, 1.0, 1.0, 1, make_timestamp(129, 5))]
    return _add_duplicates(rng, rows)


def _generate_intraday_bars(rng):
    """Generate bars that cross midnight, skewed toward one ticker with a long run of null closes."""
    rows = []
    for ticker, num_bars in [
        ("HOT", 600),
        ("hot", 40),
        ("A_B", 11),
        ("", 10),
        ("BRK.B", 1),
    ]:
        for bar_index in range(num_bars):
            for poll in range(_maybe_inject_edge_case(rng, 1, 2, 3)):
                close = (
                    None
                    if 200 < bar_index < 420 or bar_index > 590
                    else _random_price(rng, share=0.02 if num_bars > 40 else 0.2)
                )
                volume = _maybe_inject_edge_case(rng, rng.randrange(500), None)
                rows.append(
                    (
                        ticker,
                        make_timestamp(125, bar_index * 300),
                        close,
                        volume,
                        make_timestamp(125, bar_index * 300 + poll * 15),
                    )
                )
    return _add_duplicates(rng, rows)


def _generate_rate_history(rng):
    """Generate rates with ties, date gaps and weekend dates. The last date has no valid rate."""
    rows = [("HOT", day(140), NAN, make_timestamp(140))]
    for index, ticker in enumerate([*TICKERS, "FLAT", "NO_BARS"]):
        for offset in range(-3, 132, 1 + index % 3 * 4):
            for revision in range(_maybe_inject_edge_case(rng, 1, 2)):
                rate = _maybe_inject_edge_case(
                    rng, rng.randint(-4, 12) / 1000, None, NAN, -INF, share=0.02
                )
                rows.append(
                    (
                        ticker,
                        day(offset),
                        0.003 if ticker == "FLAT" else rate,
                        make_timestamp(offset + revision * 5),
                    )
                )
    return _add_duplicates(rng, rows)


def _generate_long_market_csv(rng):
    lines = ["Date,HOT_Close,OLD_Close,HOT_Volume"]
    for offset in range(-200, 100):
        closes = (
            _maybe_inject_edge_case(rng, str(rng.randint(90, 110)), "", "0", "-")
            for _ in range(2)
        )
        lines.append(
            _maybe_inject_edge_case(
                rng,
                f"{day(_maybe_inject_edge_case(rng, offset, 0))},{','.join(closes)},5.0",
                "",
                "x",
                share=0.05,
            )
        )
    return "\n".join(lines)


def _build_archive_rows(csv_texts):
    return [
        (index - 2, make_timestamp(index // 4), text)
        for index, text in enumerate(csv_texts)
    ]


def _generate_book_candidates(rng):
    rows = []
    for book_id in (1, 2, 3, 4, 5, 6, 7, 8, 99):
        tickers = [
            f"B{book_id}T{index}"
            for index in range(150 if book_id == 1 else 30 if book_id == 7 else 0)
        ]
        for ticker in tickers if book_id == 7 else tickers + TICKERS:
            for submission in range(_maybe_inject_edge_case(rng, 1, 2, 3, share=0.3)):
                rate = _maybe_inject_edge_case(
                    rng, rng.randint(-1, 4) / 1000, None, NAN, INF, -0.0
                )
                volume = _maybe_inject_edge_case(
                    rng, rng.uniform(0, 900_000), None, NAN, -1.0, 0.0
                )
                rows.append(
                    (book_id, ticker, rate, None, volume, make_timestamp(0, submission))
                )
    return _add_duplicates(rng, rows)


def _generate_trade_plans(rng):
    raw_tickers = [
        "HOT",
        "HOT",
        " hot ",
        "brk.b",
        "\N{NO-BREAK SPACE}HOT",
        "a_b",
        "flat",
        "ａ",
        "",
        None,
        "UNKNOWN",
    ]
    rows = [
        {
            "trade_id": index - 5,
            "account_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 99, None]),
            "ticker": rng.choice(raw_tickers),
            "planned_at": _maybe_inject_edge_case(
                rng,
                make_timestamp(rng.choice([-5, 30, 90, 125, 126, 200]), index * 300),
                None,
            ),
            "capital": _maybe_inject_edge_case(
                rng, 50_000.0, None, NAN, -1000.0, 1e30, share=0.3
            ),
            "risk_pct": _maybe_inject_edge_case(
                rng, 2.0, None, INF, 0.0, 2.5, share=0.4
            ),
            "entry_price": _maybe_inject_edge_case(rng, 100.0, None, NAN, 0.0),
            "stop_price": _maybe_inject_edge_case(
                rng, rng.choice([95.0, 90.1, 99.999, -9.0]), None, 100.0, 105.0
            ),
            "target_price": _maybe_inject_edge_case(
                rng, rng.choice([105.0, 109.9, 500.0]), None, 90.0
            ),
            "shares": _maybe_inject_edge_case(rng, None, 0, -10, 500_000, share=0.3),
            "commission": _maybe_inject_edge_case(rng, 5.0, None, NAN),
            "slippage_pct": _maybe_inject_edge_case(rng, 0.2, None, -INF),
        }
        for index in range(280)
    ]
    return _add_duplicates(rng, rows)


def _generate_scenario_returns(rng):
    scenarios = [(1, "long", 400), (6, "never-starts", 1), (99, "unknown", 5)]
    scenarios += [(1, f"base-{index}", 4) for index in range(45)]
    scenarios += [
        (account_id, name, 8)
        for account_id in (2, 3, 4, 5)
        for name in ("base", "Base", "")
    ]
    rows = [
        (
            account_id,
            name,
            step,
            _maybe_inject_edge_case(
                rng,
                rng.randint(-9, 9) / 100,
                None,
                NAN,
                -1.5,
                -1.0 if num_steps < 9 else 0.0,
            ),
        )
        for account_id, name, num_steps in scenarios
        for step in range(-1, num_steps)
        if rng.random() < 0.9
    ]
    return _add_duplicates(rng, rows)
