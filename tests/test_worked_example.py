"""Test two builds of the star schema from synthetic documents against hard-coded values and keys."""

import pytest

from tapewright.lake import Lake
from tapewright.models.prices import MEASURES
from tapewright.plans import star
from tapewright.sources.datasets import RAW_SCHEMA
from tests.building import at, envelope, frame, tick, collect_tuples, naive_datetime

# Covers invalid values, a wrong-case key, numeric strings and a UTC offset, for a ticker with no company record.
MALFORMED_TICK = (
    '{"ticker":"ZZZ","Open":"abc","High":"NaN","low":7,"Close":"12.5","Volume":"2.5",'
    '"event_time":"2026-01-30 14:30:00-05:00"}'
)
TICKS = {
    "first": [
        (tick("AAA", "01-30 14:30", 100.5, Volume=1200.0), "14:30:10"),
        (
            tick(
                "AAA",
                "01-30 14:30",
                101.0,
                Open=100.0,
                High=101.5,
                Low=99.5,
                Volume=1500.0,
            ),
            "14:30:20",
        ),
        (
            tick(
                "BBB", "01-30 14:30", None, Open=None, High=None, Low=None, Volume=None
            ),
            "14:30:20",
        ),
        (MALFORMED_TICK, "14:30:20"),
        (tick("AAA", "01-30 14:31", 102.0), "14:31:10"),
    ],
    "second": [
        (tick("BBB", "01-30 14:31", 50.0), "14:31:10"),
        (tick("AAA", "01-30 14:31", 102.5, Volume=3_000_000_000), "14:31:20"),
        (tick("AAA", "01-30 14:29", 99.0), "14:31:30"),
        ('{"ticker":"BBB"}', "14:31:30"),
        (tick(None, "01-30 14:31", 1.0), "14:31:30"),
    ],
}
COMPANIES = {
    "first": [
        (
            envelope("AAA", longName="Alder Ltd", sector="Technology", marketCap=1000),
            "01-29",
        ),
        (
            envelope(
                "AAA",
                longName="Alder Inc",
                sector="Technology",
                marketCap=3_800_000_000_000,
                tags=["a"],
            ),
            "01-30",
        ),
        (
            envelope("BBB", longName="Birch Bank", sector="Finance", marketCap=5000),
            "01-30",
        ),
    ],
    "second": [
        (envelope("BBB", longName="Birch Group"), "01-31"),
        (envelope("CCC"), "01-31"),
    ],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for load_id in ("first", "second"):
        ticks = [(payload, at(f"01-30 {time}")) for payload, time in TICKS[load_id]]
        lake.raw_prices.append(frame(spark, RAW_SCHEMA, ticks), load_id)
        lake.raw_companies.append(
            frame(
                spark,
                RAW_SCHEMA,
                [(payload, at(day)) for payload, day in COMPANIES[load_id]],
            ),
            load_id,
        )
        star.build_star_schema(lake)
    return lake


def test_price_staging(built):
    rows = collect_tuples(
        built.price_staging.read(),
        "transaction_id",
        "ticker",
        "trade_timestamp",
        *MEASURES,
    )
    assert sorted(rows) == [
        (
            "065a3df9bb76d3753be2bcd3344dc670",
            "AAA",
            naive_datetime("01-30 14:31"),
            102.5,
            0.0,
            0.0,
            0.0,
            3_000_000_000,
        ),
        (
            "1ace4aea3a4bbb5fc89ce3528de3b9bb",
            "BBB",
            naive_datetime("01-30 14:30"),
            0.0,
            0.0,
            0.0,
            0.0,
            0,
        ),
        (
            "2e3019e49bed811072497f1b66ed1a1b",
            "AAA",
            naive_datetime("01-30 14:29"),
            99.0,
            0.0,
            0.0,
            0.0,
            0,
        ),
        (
            "3e40f3f77929dbda5290928af53bd7f7",
            "AAA",
            naive_datetime("01-30 14:30"),
            101.0,
            100.0,
            101.5,
            99.5,
            1500,
        ),
        ("756b054535af5837e2050f84d2946ccf", "BBB", None, 0.0, 0.0, 0.0, 0.0, 0),
        (
            "80b53ea28d64e4b969e7708ab6538e79",
            None,
            naive_datetime("01-30 14:31"),
            1.0,
            0.0,
            0.0,
            0.0,
            0,
        ),
        (
            "e56a0f0af227fc6c41220f2efdcdb383",
            "ZZZ",
            naive_datetime("01-30 14:30"),
            12.5,
            0.0,
            0.0,
            0.0,
            3,
        ),
    ]


def test_dimension(built):
    assert sorted(
        collect_tuples(
            built.dimension.read(),
            "ticker",
            "company_pk",
            "company_name",
            "sector",
            "market_cap",
        )
    ) == [
        (
            "AAA",
            "e1faffb3e614e6c2fba74296962386b7",
            "Alder Inc",
            "Technology",
            3_800_000_000_000,
        ),
        ("BBB", "2bb225f0ba9a58930757a868ed57d9a3", "Birch Group", None, None),
        ("CCC", "defb99e69a9f1f6e06f15006b1f166ae", None, None, None),
    ]


def test_only_bars_without_company_fail_quality_checks(built):
    failed_checks = [
        row for row in star.check_star_schema(built).rows if not row.passed
    ]
    assert built.fact.read().count() == 7
    assert failed_checks == [("fact_stock_prices", "company_pk", "not_null", 2, False)]
