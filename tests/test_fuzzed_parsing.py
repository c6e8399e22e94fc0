"""Fuzz test Spark message parsing against a Python reference, using deliberately corrupted synthetic messages."""

import json
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tapewright.ingest.messages import parse_and_validate_feed
from tapewright.models.prices import MEASURE_KEYS, MEASURES, PRICES
from tapewright.sources.datasets import MESSAGE_SCHEMA
from tests.building import at, collect_tuples

VALID_MESSAGES = (
    '{"Open": 1.13, "High": 1e2, "Low": -3, "Close": 10.5, "Volume": 577.5, "event_time": "2026-02-28 14:38:00+00:00"}',
    '{"Open": " 1.5 ", "Low": [1], "Close": "9.2e+01", "Volume": "1450", "event_time": "2026-12-31T23:59:59.5Z"}',
    '{"Close": null, "Volume": 922337203685477580, "a": {"b": 1, "bb": "\\u00eb"}, "event_time": "2026-02-03 09:30"}',
    '[{"a": 1, "aa": 2}]',
)
FUZZ_TOKENS = (
    *"{}[]\",:.-+ eE0159\\/\t\nTZdx'é",
    "",
    "",
    "",
    "NaN",
    "null",
    "Infinity",
    "\x00",
    "\ufeff",
)


def generate_fuzzed_message(rng: Random) -> str:
    payload = rng.choice(VALID_MESSAGES)
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(payload) + 1)
        payload = (
            payload[:position]
            + rng.choice(FUZZ_TOKENS)
            + payload[position + rng.randint(0, 1) :]
        )
    return payload


def parse_decimal(value: object) -> Decimal:
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        return Decimal(value) if math.isfinite(float(value)) else Decimal(0)
    return Decimal(0)


def parse_timestamp(value: object) -> datetime | None:
    if value is None:
        return None
    pattern = r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-](?P<hours>\d\d)(:?[0-5]\d)?)?"
    match = isinstance(value, str) and re.fullmatch(pattern, value)
    if not match or int(match["hours"] or 0) > 23:
        raise ValueError(value)
    return datetime.fromisoformat(match[1])


def parse_message_in_python(payload: str) -> tuple:
    """Return ``(reason,)`` for a rejected message, or ``(None, event_time, *measures)`` for a valid one."""
    duplicate_key_flags = []

    def track_duplicate_keys(pairs: list[tuple]) -> dict:
        duplicate_key_flags.append(len(dict(pairs)) < len(pairs))
        return dict(pairs)

    try:
        tick = json.loads(
            payload,
            object_pairs_hook=track_duplicate_keys,
            parse_float=str,
            parse_int=str,
            parse_constant=int,
        )
    except ValueError:
        return ("malformed",)
    if not isinstance(tick, dict):
        return ("not_object",)
    if any(duplicate_key_flags):
        return ("repeated_key",)
    try:
        event_time = parse_timestamp(tick.get("event_time"))
    except ValueError:
        return ("unreadable_event_time",)
    volume = int(parse_decimal(tick.get("Volume")).to_integral_value(ROUND_HALF_UP))
    prices = (float(parse_decimal(tick.get(MEASURE_KEYS[price]))) for price in PRICES)
    return None, event_time, *prices, volume if -(2**63) <= volume < 2**63 else 0


@pytest.mark.parametrize("seed", [1, 2])
def test_spark_parser_matches_python_reference(frame, seed):
    rng = Random(seed)
    payloads = sorted({generate_fuzzed_message(rng) for _ in range(15_000)})
    messages_df = frame(
        MESSAGE_SCHEMA,
        [
            (offset, at("02-18 14:30"), payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    rows = collect_tuples(
        parse_and_validate_feed(messages_df.repartition(4)),
        "message_offset",
        "reason",
        "trade_timestamp",
        *MEASURES,
    )
    actual = {
        payloads[offset]: (reason,) if reason else (None, *values)
        for offset, reason, *values in rows
    }
    mismatches = [
        (payload, actual[payload], parse_message_in_python(payload))
        for payload in payloads
        if actual[payload] != parse_message_in_python(payload)
    ]
    assert mismatches[:5] == []
    assert len({result[0] for result in actual.values()}) == 5
