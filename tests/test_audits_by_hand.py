"""Test each audit query on small synthetic inputs against hand-computed results."""

import json
from datetime import date
from hashlib import md5
from math import inf, nan

from tapewright.audits import queries
from tests.building import at, envelope, tick, naive_datetime

MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)
MARKET_OPEN = "02-02 14:30"
# Intentionally invalid records: an unparseable event time and truncated JSON.
UNREADABLE = '{"ticker": "A", "event_time": "NaT"}'
CUT_OFF = '{"ticker": "A'


def loaded(ingestion_time: str, *documents: str) -> list[tuple]:
    return [(document, at(ingestion_time)) for document in documents]


def make_transaction_id(ticker: str, event_time: str) -> str:
    return md5(f"{ticker}-2026-{event_time}:00.000".encode()).hexdigest()


def test_bar_settles_at_last_value_change(expect):
    raw_ticks = loaded(
        "02-02 14:31",
        tick("BACK", MARKET_OPEN, 1),
        tick("REVISED", MARKET_OPEN, 1),
        tick(None, MARKET_OPEN, 1),
    )
    raw_ticks += loaded(
        "02-02 14:32",
        tick("BACK", MARKET_OPEN, 2),
        tick("RESENT", MARKET_OPEN, 1),
        tick("UNDATED", None, 1),
    )
    raw_ticks += loaded("02-02 15:30", tick("REVISED", MARKET_OPEN, 2))
    raw_ticks += loaded(
        "02-04 14:30", tick("BACK", MARKET_OPEN, 1), tick("RESENT", MARKET_OPEN, 1)
    )
    expect(
        queries.bar_settling_times,
        [(MONDAY, 3, 1, 2, 2, 172_800.0)],
        stock_prices_json=raw_ticks,
    )


def test_staged_file_overlap_reports_every_file(expect):
    old_tick = tick("A", MARKET_OPEN, 1)
    company = envelope("A")
    new_tick = tick("A", MARKET_OPEN, 2)
    early, late = at("02-03 10:00"), at("02-03 11:00")
    files = {
        (2, early): [old_tick, company, new_tick, new_tick, CUT_OFF],
        (1, late): [old_tick, new_tick, CUT_OFF, ""],
        (3, late): ["", "  "],
    }
    expect(
        queries.staged_file_overlap,
        [
            (2, "f", early, 2, 0, 2, 1),
            (1, "f", late, 1, 1, 0, 1),
            (3, "f", late, 0, 0, 0, 0),
        ],
        staged_lines=[
            (file_id, "f", put_at, line)
            for (file_id, put_at), lines in files.items()
            for line in lines
        ],
        stock_prices_json=loaded(MARKET_OPEN, old_tick, old_tick),
        company_info_json=loaded(MARKET_OPEN, company),
    )


def test_ingestion_gap_must_exceed_fifteen_minutes(expect):
    times = [
        "02-02 14:00",
        "02-02 14:15",
        "02-02 14:30:30",
        "02-02 14:30:30",
        "02-02 14:31",
        "02-03 14:31",
    ]
    expect(
        queries.loading_outages,
        [
            (at("02-02 14:15"), at("02-02 14:30:30"), 15.5, 2),
            (at("02-02 14:31"), at("02-03 14:31"), 1440.0, 1),
        ],
        stock_prices_json=[("{}", at(time)) for time in times],
    )


def test_detects_bars_shifted_by_dropped_utc_offset(expect):
    new_york_time = {"event_time": "2026-02-02 09:30:00-05:00"}
    ticks = [
        tick("TWIN", None, **new_york_time),
        tick("TWIN", MARKET_OPEN),
        tick("ALONE", None, **new_york_time),
    ]
    expect(
        queries.offset_shifted_bars,
        [
            (
                make_transaction_id(ticker, "02-02 09:30"),
                ticker,
                naive_datetime("02-02 09:30"),
                300,
                ticker == "TWIN",
            )
            for ticker in ("TWIN", "ALONE")
        ],
        stock_prices_json=loaded(
            "02-02 14:31", *ticks, tick(None, None, **new_york_time)
        ),
    )


TWO_DAY_TICKS = [
    *loaded(
        "02-02 23:59:59",
        tick("A", MARKET_OPEN, 1),
        tick("A", MARKET_OPEN, 1),
        tick("B", MARKET_OPEN, 5),
        UNREADABLE,
    ),
    *loaded("02-03 00:00", tick("A", MARKET_OPEN, 2), tick(None, None)),
    *loaded("02-03 09:00", tick("A", MARKET_OPEN)),
]


def test_each_raw_row_is_rejected_superseded_or_staged(expect):
    expect(
        queries.raw_row_balance,
        [(MONDAY, 4, 1, 2, 1), (TUESDAY, 3, 0, 1, 2)],
        stock_prices_json=TWO_DAY_TICKS,
    )


def test_duplicate_bars_report_copy_version_and_load_counts(expect):
    expected_row = (
        make_transaction_id("A", MARKET_OPEN),
        4,
        3,
        3,
        at("02-02 23:59:59"),
        at("02-03 09:00"),
        1.0,
        2.0,
    )
    expect(queries.resent_bars, [expected_row], stock_prices_json=TWO_DAY_TICKS)


def test_zeroed_price_audit_reports_last_valid_close_overwritten_by_empty_resend(
    expect,
):
    expected_row = (
        make_transaction_id("A", MARKET_OPEN),
        "A",
        naive_datetime(MARKET_OPEN),
        at("02-03 09:00"),
        2.0,
        at("02-03 00:00"),
        3,
    )
    expect(queries.zeroed_price_audit, [expected_row], stock_prices_json=TWO_DAY_TICKS)


def test_daily_merge_log_counts_inserts_and_updates(expect):
    monday_watermark = at("02-02 23:59:59")
    tuesday_watermark = at("02-03 09:00")
    expected = [
        (MONDAY, None, monday_watermark, 3, 2, 0, 2),
        (TUESDAY, monday_watermark, tuesday_watermark, 3, 1, 1, 3),
    ]
    expect(queries.daily_merge_log, expected, stock_prices_json=TWO_DAY_TICKS)


def test_raw_layer_checks_count_failing_values_or_rows(expect):
    expect(
        queries.raw_layer_checks,
        [
            ("ticks", "transaction_id", "unique", 6, 1, False),
            ("ticks", "trade_timestamp", "not_null", 6, 1, False),
            ("ticks", "ticker", "not_null", 6, 1, False),
            ("ticks", "ticker", "relationships", 6, 4, False),
            ("companies", "ticker", "unique", 4, 0, True),
            ("companies", "ticker", "not_null", 4, 2, False),
        ],
        stock_prices_json=TWO_DAY_TICKS,
        company_info_json=loaded(MARKET_OPEN, *map(envelope, ["a", "B", None, None])),
    )


def test_orphan_tickers_suggest_smallest_normalized_match(expect):
    ticks = [
        tick(" ab", MARKET_OPEN),
        tick(" ab", "02-03 14:30"),
        tick("", None),
        tick("AB", MARKET_OPEN),
        tick(None, MARKET_OPEN),
    ]
    expect(
        queries.orphan_price_tickers,
        [
            (
                " ab",
                2,
                naive_datetime(MARKET_OPEN),
                naive_datetime("02-03 14:30"),
                "AB",
            ),
            ("", 1, None, None, None),
        ],
        stock_prices_json=loaded(MARKET_OPEN, *ticks),
        company_info_json=loaded(
            MARKET_OPEN, envelope("Ab"), envelope("AB"), envelope(None)
        ),
    )


def test_symbol_is_stale_after_more_than_one_day(expect):
    ticks = [
        tick("NEW", "02-03 14:31", 1),
        tick("EDGE", "02-02 14:31", 1),
        tick("OLD", MARKET_OPEN, 1),
    ]
    expect(
        queries.symbol_coverage,
        [
            (
                "NEW",
                False,
                1,
                naive_datetime("02-03 14:31"),
                at("02-02 00:00"),
                False,
                True,
            ),
            ("EDGE", False, 1, naive_datetime("02-02 14:31"), None, False, True),
            (
                "OLD",
                True,
                2,
                naive_datetime(MARKET_OPEN),
                at("02-03 00:01"),
                True,
                False,
            ),
            ("LISTED", True, 0, None, None, True, True),
        ],
        stock_prices_json=loaded(MARKET_OPEN, *ticks, tick("OLD", "02-05 14:30")),
        company_info_json=loaded("02-02 00:00", envelope("NEW"))
        + loaded("02-03 00:01", envelope("OLD")),
        tracked_symbols=[("OLD",), ("OLD",), ("LISTED",)],
    )


def test_bar_gap_requires_five_unpriced_minutes_on_same_date(expect):
    times = [MARKET_OPEN, "02-02 14:35:59", "02-02 14:41", "02-03 15:00"]
    ticks = [*(tick("A", time, 1) for time in times), tick("A", "02-02 14:38")]
    expected_row = (
        "A",
        naive_datetime("02-02 14:36"),
        naive_datetime("02-02 14:40"),
        5,
    )
    expect(
        queries.bar_gaps, [expected_row], stock_prices_json=loaded(MARKET_OPEN, *ticks)
    )


def test_topic_reconciliation_flags_duplicated_lost_and_pending_messages(expect):
    payloads = {
        ticker: json.dumps({"ticker": ticker})
        for ticker in ("FINE", "TWICE", "LOST", "PENDING", "OLD", None)
    }
    early = at("02-02 14:00")
    last_load = at(MARKET_OPEN)
    messages = [
        (early, payloads[ticker]) for ticker in ("FINE", "TWICE", "LOST", None, None)
    ]
    messages += [(last_load, payloads["PENDING"]), (early, CUT_OFF)]
    expect(
        queries.topic_raw_reconciliation,
        [
            ("TWICE", None, None, 1, 2, early, "duplicated"),
            ("LOST", None, None, 1, 0, early, "lost"),
            (None, None, None, 2, 1, early, "lost"),
            ("PENDING", None, None, 1, 0, last_load, "pending"),
        ],
        tick_messages=[(offset, *message) for offset, message in enumerate(messages)],
        stock_prices_json=loaded(
            "02-02 14:01",
            *(payloads[ticker] for ticker in ("FINE", "TWICE", "TWICE", None)),
        )
        + loaded(MARKET_OPEN, payloads["OLD"]),
    )


def test_provider_reconciliation_counts_each_bar_once(expect):
    staged_closes = {0: 1.0, 1: 1.0, 2: 1.0, 3: None, 4: 1.0}
    provider_closes = {0: 1.0000005, 1: 1.5, 2: nan, 3: inf, 5: 1.0}
    expect(
        queries.provider_bar_reconciliation,
        [("A", MONDAY, 2, 2, 1, 1, 0.5)],
        stock_prices_json=loaded(
            MARKET_OPEN,
            *(
                tick("A", f"02-02 14:3{offset}", close)
                for offset, close in staged_closes.items()
            ),
        ),
        minute_bars=[
            ("A", at(f"02-02 14:3{offset}"), 1.0, 1.0, 1.0, close, 1.0)
            for offset, close in provider_closes.items()
        ]
        * 2,
    )


def test_tick_field_profile_classifies_values_by_type(expect):
    values = [None, 1.5, " 1e3 ", "NaN", "", "1,450", True, [1]]
    documents = [json.dumps({"Close": value}) for value in values] + [
        '{"close": 1}',
        UNREADABLE,
    ]
    missing_field_rows = [
        (MONDAY, field, 10, 0, 0, 0, 0) for field in ("Open", "High", "Low", "Volume")
    ]
    expected = [(MONDAY, "Close", 2, 1, 1, 1, 5), *missing_field_rows]
    expect(
        queries.tick_field_profile,
        expected,
        stock_prices_json=loaded(MARKET_OPEN, *documents),
    )


def test_company_keys_are_counted_by_type(expect):
    first_load = at("02-02 00:20")
    last_load = at("02-03 00:20")
    raw_companies = loaded(
        "02-02 00:20",
        envelope("A", size=1),
        envelope("B", size="1", Size={"size": 1}),
        '{"raw_data": null}',
    )
    raw_companies += loaded(
        "02-03 00:20", envelope("A", size=2.5), envelope(None, size=3, tags=None)
    )
    expected = [
        ("size", "number", 3, 1, first_load, last_load),
        ("size", "string", 1, 1, first_load, first_load),
    ]
    expected += [
        ("Size", "object", 1, 1, first_load, first_load),
        ("tags", "null", 1, 0, last_load, last_load),
    ]
    expect(queries.company_key_census, expected, company_info_json=raw_companies)


def test_bar_can_violate_multiple_rules(expect):
    cases = {
        "SOUND": ((2.0, 2.0, 1.0, 1.0, 0.0), []),
        "EMPTY": ((None, nan, inf, None, nan), ["empty_bar"]),
        "PARTIAL": ((9.0, nan, 1.0, 9.0, -1.0), ["partial_bar", "negative_volume"]),
        "UPSIDE DOWN": ((1.0, 1.0, 2.0, 1.0, 1.0), ["high_below_low", "outside_range"]),
        "FREE": ((1.0, 1.0, 0.0, 1.0, 1.0), ["price_not_positive"]),
    }
    expect(
        queries.bar_rule_violations,
        [
            (ticker, at(MARKET_OPEN), rule)
            for ticker, (_, rules) in cases.items()
            for rule in rules
        ],
        minute_bars=[
            (ticker, at(MARKET_OPEN), *values) for ticker, (values, _) in cases.items()
        ]
        * 2,
    )


def test_ingestion_lateness_thresholds_are_exclusive(expect):
    raw_ticks = loaded(
        "02-03 14:35",
        tick("A", "02-03 14:30"),
        tick("A", "02-03 14:29"),
        tick("A", "02-03 14:36"),
    )
    raw_ticks += loaded(
        "02-03 15:00",
        tick("A", "02-02 15:00"),
        tick("B", "02-02 14:59"),
        tick(None, MARKET_OPEN),
    )
    expected = [
        (at("02-03 14:00"), 3, 1, 0, 200.0, 360.0, 0),
        (at("02-03 15:00"), 2, 2, 1, 86_430.0, 86_460.0, 1),
    ]
    expect(queries.ingestion_lateness, expected, stock_prices_json=raw_ticks)


def test_heavy_hitter_has_at_least_one_in_500_ticks(expect):
    tickers = ["MOST"] * 997 + ["EDGE"] * 2 + ["RARE"] + [None] * 50
    expect(
        queries.heavy_hitter_tickers,
        [("MOST", 997, 0.997, 1000), ("EDGE", 2, 0.002, 1000)],
        stock_prices_json=loaded(
            MARKET_OPEN, *(tick(ticker, None) for ticker in tickers)
        ),
    )
