"""Test each market analytics query on small synthetic inputs against hand-computed results."""

from datetime import date, datetime, timedelta
from itertools import accumulate
from math import exp, inf, log, nan, sqrt

from tapewright.analytics import queries
from tests.building import at, envelope, tick, naive_datetime

MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)
THURSDAY = date(2026, 2, 5)
MINUTES_PER_DAY = 24 * 60


def loaded(*documents: str) -> list[tuple]:
    return [(document, at("02-06 00:00")) for document in documents]


def minute(offset: int) -> datetime:
    """Return the timestamp ``offset`` minutes after Monday's market open."""
    return at("02-02 14:30") + timedelta(minutes=offset)


def make_flat_bars(
    ticker: str, closes: dict[int, float], volume: float = 1.0
) -> list[tuple]:
    """Build provider bars with identical OHLC prices, including a duplicate of each bar."""
    return [
        (ticker, minute(offset), *[close] * 4, volume)
        for offset, close in closes.items()
    ] * 2


def make_bars_from_returns(ticker: str, returns: list[float]) -> list[tuple]:
    return make_flat_bars(
        ticker, dict(enumerate(map(exp, accumulate(returns, initial=0))))
    )


def make_daily_ticks(**closes: list[float | None]) -> list[tuple]:
    """Build one raw tick per ticker per day, starting on Monday."""
    daily_closes = (
        (ticker, day, close)
        for ticker in closes
        for day, close in enumerate(closes[ticker], MONDAY.day)
    )
    return loaded(
        *(
            tick(ticker, f"02-0{day} 20:00", close)
            for ticker, day, close in daily_closes
        )
    )


def test_daily_candles_use_only_fully_priced_bars(expect):
    ticks = [
        tick("A", "02-02 14:30", 99, Volume=99),
        tick("A", "02-02 14:31", 2, Open=3, High=4, Low=2, Volume=10),
        tick("A", "02-02 14:32", 6, Open=2, High=7, Low=1, Volume=30),
        tick("A", "02-02 14:33", 5, Open=6, High=6, Low=5, Volume=-8),
        tick("A", "02-03 00:00", 5, Open=5, High=5, Low=5),
    ]
    expected = [
        ("A", MONDAY, 3.0, 7.0, 1.0, 5.0, 40, 5.0, 3),
        ("A", TUESDAY, 5.0, 5.0, 5.0, 5.0, 0, None, 1),
    ]
    expect(queries.daily_candles, expected, stock_prices_json=loaded(*ticks, *ticks))


def test_resampled_bars_align_to_clock_boundaries(expect):
    bars = make_flat_bars("A", {0: 2.0, 4: 3.0, 6: nan, 30: 9.0}) + make_flat_bars(
        "A", {5: 1.0}, volume=-4.0
    )
    first = (2.0, 3.0, 2.0, 3.0, 2.0, 2)
    merged = (2.0, 3.0, 1.0, 1.0, 2.0, 3)
    last = (9.0, 9.0, 9.0, 9.0, 1.0, 1)
    candles = [
        (5, 0, first),
        (5, 5, (1.0, 1.0, 1.0, 1.0, 0.0, 1)),
        (15, 0, merged),
        (60, -30, merged),
    ]
    candles += [(interval, 30, last) for interval in (5, 15, 60)]
    expected = [
        ("A", interval, minute(start), *values) for interval, start, values in candles
    ]
    expect(queries.resample_bars, expected, minute_bars=bars)


def test_price_grid_forward_fills_within_each_day(expect):
    bars = make_flat_bars(
        "A",
        {
            1: 1.0,
            4: 2.0,
            5: 0.0,
            15: 3.0,
            MINUTES_PER_DAY + 1: 4.0,
            MINUTES_PER_DAY + 4: 5.0,
        },
    )
    expected = [("A", minute(offset), 2.0, minute(4), True) for offset in (5, 10)] + [
        ("A", minute(15), 3.0, minute(15), False)
    ]
    expect(queries.filled_price_grid, expected, minute_bars=bars)


def test_daily_returns_skip_days_without_prices(expect):
    expect(
        queries.daily_returns,
        [
            ("A", MONDAY, 10.0, None, None, None, 0.0),
            ("A", TUESDAY, 20.0, MONDAY, 10.0, 1.0, 1.0),
            ("A", THURSDAY, 15.0, TUESDAY, 20.0, -0.25, 0.5),
        ],
        stock_prices_json=make_daily_ticks(A=[10, 20, None, 15])
        + loaded(tick("A", "02-02 14:30", 7)),
    )


def test_quote_board_includes_companies_without_prices(expect):
    companies = [
        envelope("A", longName="Alder", sector="Wood", currency="USD"),
        envelope("B"),
        envelope(None),
    ]
    expect(
        queries.latest_quote_board,
        [
            (
                "A",
                "Alder",
                "Wood",
                "USD",
                naive_datetime("02-03 20:00"),
                12.0,
                10.0,
                0.2,
                30.0,
                10.0,
            ),
            ("B", *[None] * 9),
        ],
        stock_prices_json=make_daily_ticks(A=[10, 12, None], UNKNOWN=[1])
        + loaded(tick("A", "02-03 14:30", 30)),
        company_info_json=loaded(*companies),
    )


def test_market_breadth_compares_with_previous_close_and_intraday_range(expect):
    opening_ticks = [
        tick(ticker, "02-03 14:30", close)
        for ticker, close in {"A": 10, "B": 9, "NEW": 5}.items()
    ]
    expect(
        queries.market_breadth,
        [
            (naive_datetime("02-02 20:00"), 2, 0, 0, 0, 0, 0),
            (naive_datetime("02-03 14:30"), 3, 0, 1, 1, 0, 0),
            (naive_datetime("02-03 20:00"), 3, 1, 1, 0, 1, 1),
        ],
        stock_prices_json=make_daily_ticks(A=[10, 11], B=[10, 9], NEW=[None, 4])
        + loaded(*opening_ticks),
    )


def test_top_movers_break_ties_by_ticker_and_exclude_unchanged_prices(expect):
    closes = {
        "a": [4, 6],
        "B": [4, 6],
        "C": [4, 6],
        "D": [4, 8],
        "E": [4, 4],
        "F": [4, 3],
    }
    movers = [
        ("gainer", 1, "D", 8.0, 1.0),
        ("gainer", 2, "B", 6.0, 0.5),
        ("gainer", 3, "C", 6.0, 0.5),
    ]
    movers.append(("loser", 1, "F", 3.0, -0.25))
    expect(
        queries.top_movers_by_sector,
        [
            (TUESDAY, "Wood", side, rank, ticker, None, *values)
            for side, rank, ticker, *values in movers
        ],
        stock_prices_json=make_daily_ticks(**closes, NOWHERE=[1, 9]),
        company_info_json=loaded(
            *(envelope(ticker, sector="Wood") for ticker in closes), envelope("NOWHERE")
        ),
    )


def test_sector_index_is_market_cap_weighted_per_currency(expect):
    caps = {"A": ("GBP", 3), "B": ("GBP", 1), "C": ("GBp", 1), "D": ("GBP", 0)}
    companies = [
        envelope(ticker, sector="Wood", currency=currency, marketCap=cap)
        for ticker, (currency, cap) in caps.items()
    ]
    expect(
        queries.sector_index,
        [
            ("Wood", "GBP", TUESDAY, 2, 0.625, 0.75, 162.5),
            ("Wood", "GBP", THURSDAY, 1, -0.5, 1.0, 81.25),
            ("Wood", "GBp", TUESDAY, 1, 0.0, 1.0, 100.0),
        ],
        stock_prices_json=make_daily_ticks(
            A=[4, 8, None, 4], B=[4, 2], C=[4, 4], D=[4, 40]
        ),
        company_info_json=loaded(*companies),
    )


def test_turnover_rollup_sums_each_level_and_keeps_null_groups(expect):
    volumes = {"A": 10, "B": 5, "UNKNOWN": 1, "IDLE": 0}
    sector_key = ("USD", "Wood")
    null_group = (None, None, None, 1, 1, 1, 2.0)
    groups = [
        ("industry", *sector_key, "Logs", 1, 1, 10, 20.0),
        ("industry", *sector_key, None, 1, 1, 5, 10.0),
    ]
    groups += [
        ("sector", *sector_key, None, 2, 2, 15, 30.0),
        ("currency", "USD", None, None, 2, 2, 15, 30.0),
    ]
    groups += [(level, *null_group) for level in ("industry", "sector", "currency")]
    common_fields = {"currency": "USD", "sector": "Wood"}
    expect(
        queries.turnover_rollup,
        [(MONDAY, *group) for group in groups],
        stock_prices_json=loaded(
            *(
                tick(ticker, "02-02 14:30", 2, Volume=volume)
                for ticker, volume in volumes.items()
            )
        ),
        company_info_json=loaded(
            envelope("A", industry="Logs", **common_fields),
            envelope("B", **common_fields),
        ),
    )


def test_bollinger_bands_start_at_twentieth_bar_and_span_days(expect):
    closes = dict.fromkeys(range(10), 1.0) | dict.fromkeys(
        range(MINUTES_PER_DAY, MINUTES_PER_DAY + 10), 3.0
    )
    expected = [
        ("A", minute(offset), close, None, None, None)
        for offset, close in closes.items()
    ]
    expected[-1] = (*expected[-1][:3], 2.0, 4.0, 0.0)
    expect(
        queries.moving_average_bands,
        expected,
        minute_bars=make_flat_bars("A", closes | {10: -1.0}),
    )


def test_volume_spike_must_exceed_five_times_trailing_median(expect):
    volumes = [1.0, 1_000.0] + [1.0, 3.0] * 9 + [10.0, nan, 16.0]
    bars = [
        bar
        for offset, volume in enumerate(volumes)
        for bar in make_flat_bars("A", {offset: nan}, volume)
    ]
    expect(
        queries.volume_spikes, [("A", minute(22), 16.0, 3.0, 16 / 3)], minute_bars=bars
    )


def test_running_vwap_resets_daily(expect):
    bars = [
        ("A", minute(0), None, 9.0, 9.0, 9.0, inf),
        ("A", minute(1), None, 4.0, 1.0, 1.0, 1.0),
    ]
    bars += make_flat_bars("A", {2: 6.0}, volume=3.0) + make_flat_bars(
        "A", {MINUTES_PER_DAY: 5.0}, volume=-1.0
    )
    expected = [
        (0, 0.0, None, 0.0),
        (1, 1.0, 2.0, 0.25),
        (2, 4.0, 5.0, 1.0),
        (MINUTES_PER_DAY, 0.0, None, None),
    ]
    expect(
        queries.running_vwap,
        [("A", minute(offset), *values) for offset, *values in expected],
        minute_bars=bars,
    )


def test_realized_volatility_uses_consecutive_minutes_including_across_midnight(expect):
    bars = make_flat_bars("A", {0: 1.0, 1: 4.0, 2: 2.0, 4: 50.0, 569: 1.0, 570: 2.0})
    expected = [
        ("A", MONDAY, 2, sqrt(5) * log(2), log(2), log(4)),
        ("A", TUESDAY, 1, log(2), 0.0, log(2)),
    ]
    expect(queries.realized_volatility, expected, minute_bars=bars)


def test_max_drawdown_uses_earliest_peak_trough_and_recovery(expect):
    bars = make_flat_bars(
        "A",
        {
            0: 4.0,
            1: 4.0,
            2: 2.0,
            MINUTES_PER_DAY: 4.0,
            MINUTES_PER_DAY + 1: 8.0,
            MINUTES_PER_DAY + 2: 4.0,
        },
    )
    bars += make_flat_bars("DOWN", {0: 4.0, 1: 3.0, 2: 0.0}) + make_flat_bars(
        "UP", {0: 1.0, 1: 2.0}
    )
    drawdowns = [
        ("A", 0.5, minute(0), minute(2), minute(MINUTES_PER_DAY)),
        ("DOWN", 0.25, minute(0), minute(1), None),
    ]
    expect(
        queries.max_drawdown,
        [*drawdowns, ("UP", 0.0, None, None, None)],
        minute_bars=bars,
    )


def test_market_beta_is_regression_slope_on_median_return(expect):
    market_returns = [0.01, -0.02] * 10
    betas = {"A": -1.0, "B": 0.0, "C": 1.0, "D": 2.0, "E": 3.0}
    bars = [
        bar
        for ticker, beta in betas.items()
        for bar in make_bars_from_returns(ticker, [beta * r for r in market_returns])
    ]
    bars += make_bars_from_returns("SHORT", market_returns[:19])
    expected = [
        (ticker, 20, beta, 1.0 if beta else None) for ticker, beta in betas.items()
    ]
    expect(queries.market_beta, expected, minute_bars=bars)


def test_peers_share_industry_and_cluster_when_highly_correlated(expect):
    returns = [0.01, -0.02] * 10
    series = {
        "A": returns,
        "B": returns,
        "C": [-r for r in returns],
        "FLAT": [0.0] * 20,
        "SHORT": returns[:19],
    }
    datasets = {
        "minute_bars": [
            bar
            for ticker in series
            for bar in make_bars_from_returns(ticker, series[ticker])
        ]
        + make_bars_from_returns("OTHER", returns),
        "company_info_json": loaded(
            *(envelope(ticker, industry="Logs") for ticker in series), envelope("OTHER")
        ),
    }
    peers = {
        "A": {"B": 1.0, "C": -1.0},
        "B": {"A": 1.0, "C": -1.0},
        "C": {"A": -1.0, "B": -1.0},
    }
    expected = [
        (ticker, rank, peer, "Logs", 20, correlation)
        for ticker in peers
        for rank, (peer, correlation) in enumerate(peers[ticker].items(), 1)
    ]
    expect(queries.correlated_peers, expected, **datasets)
    singletons = [(ticker, ticker, 1, 0) for ticker in ("C", "FLAT", "SHORT", "OTHER")]
    expect(
        queries.comovement_clusters,
        [("A", "A", 2, 1), ("B", "A", 2, 1), *singletons],
        **datasets,
    )


def test_issuer_groups_link_transitively_by_name_or_website_without_cross_field_matches(
    expect,
):
    companies = [
        envelope("C", longName=" Alder", website=""),
        envelope("B", longName="ALDER"),
        envelope("B", longName="Renamed", website="alder.example"),
        envelope("A", website="Alder.example"),
        envelope("D", longName="alder.example", website=""),
    ]
    expected = [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    expect(queries.issuer_groups, expected, company_info_json=loaded(*companies))
