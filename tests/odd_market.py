"""Synthetic market datasets with a high rate of dirty data and edge cases.

All data is generated for the tests, and the malformed JSON is intentional. The data is skewed so that one
ticker has a third of the rows, timestamps tie and cross midnight, and names differ only in case, whitespace
or non-ASCII characters.
"""

import json
from datetime import datetime, timedelta
from math import exp, inf, nan
from random import Random

from tests.building import FRAME_FIELDS, POLLED_TICKERS, at

HOT_TICKER = "HOT"
TICKERS = ("AAA", "aaa", " AAA ", "BBB", "CCC", "DDD", "", "Ünï", "ｚ", "😀")
ABSENT = object()

EDGE_CASE_MEASURES = (
    *(
        None,
        ABSENT,
        "NaN",
        "",
        "1,450",
        "1.5d",
        "0x10",
        "Infinity",
        True,
        [1],
        {"a": 1},
    ),
    *(" 12.5 ", "1e2", "+.5", "7.", 0, -3.5, 2.5, 3_000_000_000),
)
EDGE_CASE_TIMES = (
    *(
        None,
        ABSENT,
        "",
        "NaT",
        1770000000,
        "2026-02-18",
        "2026-02-30 14:30:00",
        "2026-02-18 14:30:00 UTC",
    ),
    *(
        "2026-02-18 09:30:00-05:00",
        "2026-02-18T14:30:00Z",
        "2026-02-18 14:30:00",
        "2026-02-18T14:30:00.0004+00:00",
    ),
    *(
        "2026-02-18 14:30:20.5",
        "2026-03-08 02:30:00",
        "2025-11-02 01:30:00",
        "1969-12-31 23:59:59.9995",
    ),
)
MALFORMED_JSON_TEXTS = (
    *(
        "",
        "   ",
        "\t",
        '{"a": ',
        '{"a": NaN}',
        '{"a": -Infinity}',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 1} {}',
        "{}]",
    ),
    *(
        "[]",
        '[{"a": 1}]',
        '"text"',
        "12",
        "null",
        "true",
        '{"a": 1, "a": 2}',
        '{"a": [{"b": 1, "b": 1}]}',
    ),
)
EDGE_CASE_OBJECTS = (
    "{}",
    ' { "a" : "NaN" } ',
    '{"a": 1, "A": 2}',
    '{"note": "raw_data", "in": {"raw_data": 1}}',
)

# Start times of the tick windows. The windows span midnight and the log cutoffs used by the named queries.
TICK_WINDOW_STARTS = (
    "02-09 14:30",
    "02-10 23:54",
    "02-11 14:25",
    "02-13 14:30",
    "02-17 14:25",
    "02-18 23:54",
)
# The provider's historical bars cover windows months apart, on either side of the models' training cutoff.
BAR_WINDOW_STARTS = (
    "01-02 15:00",
    "02-11 23:30",
    "02-13 14:30",
    "02-16 23:30",
    "02-18 14:30",
    "04-20 14:30",
)


def make_datasets() -> dict[str, list[tuple]]:
    rng = Random(7)
    ticks = [_make_raw_tick(rng) for _ in range(1500)]
    envelopes = [_make_raw_envelope(rng) for _ in range(150)]
    sent_ticks = ticks[:600] + ticks[:60] + [_make_raw_tick(rng) for _ in range(150)]
    return {
        "stock_prices_json": ticks
        + ticks[30:130]
        + envelopes[:3]
        + _make_raw_rows(EDGE_CASE_OBJECTS),
        "company_info_json": envelopes
        + envelopes[:9]
        + _make_current_envelopes()
        + ticks[:3]
        + _make_raw_rows(EDGE_CASE_OBJECTS),
        "tick_messages": _make_messages(
            rng,
            sent_ticks
            + _make_raw_rows((None, *MALFORMED_JSON_TEXTS, *EDGE_CASE_OBJECTS)),
        ),
        "staged_lines": _make_staged_lines(
            rng, [text for text, _ in sent_ticks[500:] + envelopes[:40]]
        ),
        "minute_bars": _make_minute_bars(rng),
        "bar_frames": _make_bar_frames(rng),
        "company_docs": _make_company_docs(rng),
        "tracked_symbols": [
            (ticker,) for ticker in (HOT_TICKER, HOT_TICKER, *TICKERS[1:], "NOWHERE")
        ],
    }


def _choose_ticker(rng: Random, *extra_choices: object) -> object:
    return (
        HOT_TICKER if rng.random() < 1 / 3 else rng.choice((*TICKERS, *extra_choices))
    )


def _choose_usual_or_edge_case(
    rng: Random, usual: object, edge_cases: tuple, edge_case_rate: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else usual


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def _make_raw_rows(texts: tuple) -> list[tuple]:
    return [(text, at("02-18 23:59")) for text in texts]


def _make_raw_tick(rng: Random) -> tuple[str, datetime]:
    minute = at(rng.choice(TICK_WINDOW_STARTS)) + timedelta(minutes=rng.randrange(12))
    prices = {
        key: rng.choice((99.0, 100.0, 100.5, 102.0))
        for key in ("Open", "High", "Low", "Close")
    }
    polled_at = (
        (minute + timedelta(seconds=rng.choice((10, 20))))
        .replace(tzinfo=None)
        .isoformat()
    )
    fields = {
        key: _choose_usual_or_edge_case(rng, value, EDGE_CASE_MEASURES)
        for key, value in (prices | {"Volume": 1450.0}).items()
    }
    fields |= {
        "ticker": _choose_ticker(rng, None, ABSENT, "ORPHAN", "bbb", 7),
        "event_time": _choose_usual_or_edge_case(rng, str(minute), EDGE_CASE_TIMES),
        "processing_time": _choose_usual_or_edge_case(
            rng, polled_at, (None, ABSENT, "soon")
        ),
        "INGESTION_TIME": _choose_usual_or_edge_case(rng, ABSENT, (None, "earlier")),
        "close": _choose_usual_or_edge_case(rng, ABSENT, (1.0,)),
    }
    delay = _choose_usual_or_edge_case(rng, rng.choice((1, 1, 2)), (-3, 6, 11, 3000))
    return json.dumps(
        _drop_absent_fields(fields), ensure_ascii=rng.random() < 0.5
    ), minute + timedelta(minutes=delay)


def _make_document(rng: Random) -> dict:
    choices = {
        "longName": (
            f"Firm {rng.randrange(900)}",
            f" FIRM {rng.randrange(900)} ",
            "",
            None,
            ABSENT,
        ),
        "sector": ("Energy", "energy", "Médias", None, ABSENT),
        "industry": ("Drilling", "Print", None, 5),
        "marketCap": (
            1000,
            3_800_000_000_000,
            "12",
            2.5,
            "1e3",
            0,
            -5,
            None,
            ABSENT,
            "n/a",
            2**63,
        ),
        "currency": ("USD", "GBP", "GBp", None),
        "website": (f"https://firm{rng.randrange(900)}.example", " ", None),
        "longBusinessSummary": ("Drills wells.", "PRINTS papers", "1234", "", None),
        "officers": ([{"title": "Chair"}], {"chair": None}, False, ABSENT),
    }
    return _drop_absent_fields(
        {key: rng.choice(values) for key, values in choices.items()}
    )


def _make_raw_envelope(rng: Random) -> tuple[str, datetime]:
    loaded_at = at("02-09 14:33") + timedelta(
        days=rng.randrange(10), minutes=rng.choice((0, 0, 20))
    )
    fields = {
        "ticker": _choose_ticker(rng, None, ABSENT, "IDLE"),
        "raw_data": _choose_usual_or_edge_case(
            rng, _make_document(rng), (None, ABSENT, {}, "gone", [1])
        ),
        "extracted_at": rng.choice(
            (loaded_at.isoformat(), "2026-02-01T00:00:00", "junk", None, ABSENT)
        ),
    }
    return json.dumps(_drop_absent_fields(fields)), loaded_at


def _make_current_envelopes() -> list[tuple]:
    """Build a valid latest snapshot for most tickers so the sector and industry reports are not empty."""
    common_fields = {"sector": "Energy", "industry": "Drilling", "currency": "USD"}
    return [
        (
            json.dumps(
                {
                    "ticker": ticker,
                    "raw_data": common_fields | {"marketCap": 100 + index},
                }
            ),
            at("02-19 00:20"),
        )
        for index, ticker in enumerate((HOT_TICKER, *TICKERS[2:]))
    ]


def _make_messages(rng: Random, raw_rows: list[tuple]) -> list[tuple]:
    rng.shuffle(raw_rows)
    delays = [
        timedelta(seconds=seconds) for seconds in (-1, 0, 30, 30, 300, 600, 600.000001)
    ]
    return [
        (index * 7_001, loaded_at - rng.choice(delays), text)
        for index, (text, loaded_at) in enumerate(raw_rows)
    ]


def _make_staged_lines(rng: Random, documents: list[str]) -> list[tuple]:
    texts = [
        *documents,
        *MALFORMED_JSON_TEXTS,
        *EDGE_CASE_OBJECTS,
        '{"raw_data": null}',
    ]
    put_times = [
        at(time)
        for time in (
            "02-12 00:00",
            "02-19 00:20",
            "02-22 10:00",
            "02-22 10:00",
            "02-23 00:00",
        )
    ]
    lines = [
        (file_id, "batch.json", put_at, text)
        for file_id, put_at in enumerate(put_times)
        for text in rng.sample(texts, 90)
    ]
    return [*lines, (9, "blank.json", put_times[0], " ")]


def _make_minute_bars(rng: Random) -> list[tuple]:
    minutes = [
        at(start) + timedelta(minutes=step)
        for start in BAR_WINDOW_STARTS
        for step in range(60)
    ]
    market_returns = [rng.gauss(0, 0.002) for _ in minutes]
    bars = [("FLAT", minute, 5.0, 5.0, 5.0, 5.0, 0.0) for minute in minutes[40:130]]
    bars += [
        ("ONCE", minutes[0], 1.0, 1.0, 1.0, 1.0, 1.0),
        ("EMPTY", minutes[0], nan, nan, None, nan, nan),
    ]
    for index, ticker in enumerate((HOT_TICKER, *TICKERS)):
        close = 100.0
        for minute, market_return in zip(minutes, market_returns):
            open_price = close
            close = close * exp(market_return + rng.gauss(0, 0.0004 * (index + 1)))
            volume = _choose_usual_or_edge_case(
                rng, rng.randrange(1000) + 0.5, (0.0, 90_000.0)
            )
            ohlcv = (
                open_price,
                max(open_price, close) + 0.1,
                min(open_price, close) - 0.1,
                close,
                volume,
            )
            if ticker == HOT_TICKER or rng.random() < 0.9 - 0.08 * index:
                dirty_ohlcv = (
                    _choose_usual_or_edge_case(
                        rng, value, (None, nan, inf, 0.0, -1.0), 0.03
                    )
                    for value in ohlcv
                )
                bars.append((ticker, minute, *dirty_ohlcv))
    return bars + bars[::9] + [bars[200]] * 500


def _make_bar_frames(rng: Random) -> list[tuple]:
    def make_measures() -> list:
        num_columns = len(POLLED_TICKERS) * len(FRAME_FIELDS)
        return [
            _choose_usual_or_edge_case(rng, rng.random(), (None, nan, inf, -inf), 0.3)
            for _ in range(num_columns)
        ]

    polls = {
        1: ("02-18 14:30:12.5", 1),
        2: ("02-18 14:33", 4),
        3: ("02-18 14:33", 3),
        4: ("02-18 14:31", 2),
    }
    return [
        (
            poll_id,
            at(polled_at),
            at("02-18 14:30") + timedelta(minutes=step),
            *make_measures(),
        )
        for poll_id, (polled_at, num_rows) in polls.items()
        for step in range(num_rows)
    ]


def _make_company_docs(rng: Random) -> list[tuple]:
    documents = [
        json.dumps(_make_document(rng), indent=rng.choice((None, 2))) for _ in range(30)
    ]
    documents += [
        None,
        *MALFORMED_JSON_TEXTS,
        *EDGE_CASE_OBJECTS,
        '{"longName": "Zoë \\"😀\\"\\n"}',
    ]
    rows = [
        (_choose_ticker(rng), at(f"02-20 0{rng.randrange(3)}:00:07.5"), text)
        for text in documents
    ]
    return rows + rows[:5]
