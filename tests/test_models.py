from hashlib import md5

import pytest
from pyspark.errors import SparkRuntimeException

from tapewright.models import companies, marts, prices
from tapewright.sources.datasets import RAW_SCHEMA
from tests.building import (
    at,
    envelope,
    collect_dict,
    tick,
    collect_tuples,
    naive_datetime,
)

MINUTE = "02-03 14:30"


@pytest.fixture
def one_load(frame):
    """Return a factory for raw DataFrames whose rows share one ingestion time."""
    return lambda *documents: frame(
        RAW_SCHEMA, [(document, at("02-03 14:31")) for document in documents]
    )


def test_invalid_measure_does_not_affect_other_measures(one_load):
    raw_df = one_load(
        tick(
            "AAA",
            MINUTE,
            " 12.5 ",
            Open={"bid": [1]},
            High="NaN",
            Low=9.25,
            low=7,
            Volume="2.5",
        )
    )
    assert collect_tuples(prices.parse_ticks(raw_df), *prices.MEASURES) == [
        (12.5, 0.0, 0.0, 9.25, 3)
    ]
    assert collect_tuples(
        prices.parse_ticks(raw_df, default=None), *prices.MEASURES
    ) == [(12.5, None, None, 9.25, 3)]


def test_volumes_beyond_double_precision_stay_exact(one_load):
    expected = {
        f"{2**53 + 1}": 2**53 + 1,
        f"{2**60}.5": 2**60 + 1,
        f"{2**63 - 1}": 2**63 - 1,
    }
    expected |= {f"{2**63}": 0, "1e999": 0}
    raw_df = one_load(
        *(f'{{"ticker": "{number}", "Volume": {number}}}' for number in expected)
    )
    assert collect_dict(prices.parse_ticks(raw_df), "ticker", "volume") == expected


def test_rejects_unparseable_but_not_missing_event_time(one_load):
    # The last two documents are intentionally malformed.
    expected = {
        "{}": None,
        '{"event_time": null}': None,
        '{"event_time": ""}': "unreadable_event_time",
        '{"event_time": 1770000000}': "unreadable_event_time",
        '[{"ticker": "AAA"}]': "not_object",
        '{"event_time": "2026-02-03 14:30:00", "Clo': "not_object",
    }
    assert (
        collect_dict(
            prices.screen_ticks(one_load(*expected)), "record_content", "reason"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("parse", "document"),
    [
        (prices.parse_ticks, '{"event_time": "NaT"}'),
        (companies.parse_companies, envelope("AAA", marketCap="n/a")),
    ],
)
def test_strict_parsing_raises_with_invalid_document_in_message(
    one_load, parse, document
):
    assert parse(one_load(document, "{}")).count() == 1
    assert parse(one_load("{}"), strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="unreadable_.*: {"):
        parse(one_load(document, "{}"), strict=True).count()


def test_deduplicates_within_load_by_poll_time_then_value(one_load):
    poll_time = "2026-02-03T14:30:{}".format
    raw_df = one_load(
        tick("POLL", MINUTE, 9.0),
        tick("POLL", MINUTE, 8.0, processing_time=poll_time(10)),
        tick("POLL", MINUTE, None, processing_time=poll_time(20)),
        tick("VALUE", MINUTE, 1.0, processing_time=poll_time(10)),
        tick("VALUE", MINUTE, 2.0, processing_time=poll_time(10)),
    )
    assert collect_dict(prices.stg_stock_prices(raw_df), "ticker", "close_price") == {
        "POLL": 0.0,
        "VALUE": 2.0,
    }


def test_surrogate_key_uses_millisecond_precision(one_load):
    raw_df = one_load(
        *(
            tick("AAA", f"{MINUTE}:00.{fraction}", 1.0)
            for fraction in ("0001", "0009", "001")
        )
    )
    assert collect_dict(
        prices.stg_stock_prices(raw_df), "trade_timestamp", "transaction_id"
    ) == {
        naive_datetime(f"{MINUTE}:00.0009"): md5(
            b"AAA-2026-02-03 14:30:00.000"
        ).hexdigest(),
        naive_datetime(f"{MINUTE}:00.001"): md5(
            b"AAA-2026-02-03 14:30:00.001"
        ).hexdigest(),
    }


def test_null_ticker_has_dimension_row_but_never_joins(one_load):
    dim_df = marts.dim_company(
        companies.stg_company_info(one_load(envelope("AAA"), envelope(None), "{}"))
    )
    staging_df = prices.stg_stock_prices(
        one_load(*(tick(ticker, MINUTE) for ticker in ("AAA", "aaa", None)))
    )
    keys = collect_dict(dim_df, "ticker", "company_pk")
    assert set(keys) == {"AAA", None} and all(keys.values())
    fact_df = marts.fact_stock_prices(staging_df, dim_df)
    assert collect_dict(fact_df, "ticker", "company_pk") == {
        "AAA": keys["AAA"],
        "aaa": None,
        None: None,
    }


def test_history_ignores_market_cap_and_adds_version_when_values_revert(frame):
    names = ["Alder", "Alder", None, "Alder"]
    days = [at(f"02-0{day} 00:20") for day in (2, 3, 4, 5)]
    raw_rows = [
        (envelope("AAA", longName=name, marketCap=day.day), day)
        for name, day in zip(names, days)
    ]
    history_df = companies.company_history(
        companies.parse_companies(frame(RAW_SCHEMA, raw_rows + raw_rows))
    )
    assert sorted(
        collect_tuples(
            history_df,
            "version_no",
            "company_name",
            "valid_from",
            "valid_to",
            "snapshots",
        )
    ) == [
        (1, "Alder", days[0], days[2], 2),
        (2, None, days[2], days[3], 1),
        (3, "Alder", days[3], None, 1),
    ]


def test_market_caps_are_rounded_without_precision_loss(one_load):
    expected = {
        "9007199254740993.0": 2**53 + 1,
        "2.49999999999999999": 2,
        "9223372036854775807.0": 2**63 - 1,
    }
    expected |= {
        "-2.5": -3,
        '" 2.5 "': 3,
        "1.5e3": 1500,
        "1e-999999999": 0,
        "9223372036854775807.5": None,
    }
    raw_df = one_load(
        *(envelope(text, marketCap="?").replace('"?"', text) for text in expected)
    )
    assert (
        collect_dict(companies.screen_companies(raw_df), "ticker", "market_cap")
        == expected
    )
