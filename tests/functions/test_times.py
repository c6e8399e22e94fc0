"""Timestamp tests. The session time zone is New York, where DST skips 02:30 on 8 March and repeats 01:30 on 1 November."""

from datetime import UTC, date, datetime

from tapewright.functions import times
from tests.building import at, naive_datetime

INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2026-02-03",
    "2026-02-30 09:30:00",
    "2026-02-03 24:00:00",
    "0000-01-01 00:00:00",
]
INVALID_TIMESTAMPS += [
    "2026-2-3 9:30:00",
    " 2026-02-03 09:30:00",
    "2026-02-03 09:30:00 EST",
    "2026-02-03 09:30:00+25:00",
]


def test_parse_wall_clock_ignores_offset(applied):
    expected = {
        "2026-02-03 09:30:00-05:00": naive_datetime("02-03 09:30"),
        "2026-02-03T09:30Z": naive_datetime("02-03 09:30"),
        "2026-02-03T09:30:00.1234567+0100": naive_datetime("02-03 09:30:00.123456"),
        "2026-03-08 02:30:00": naive_datetime("03-08 02:30"),
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert applied(times.parse_wall_clock, expected) == expected


def test_parse_instant_applies_offset_and_defaults_to_utc(applied):
    expected = {
        "2026-02-03 09:30:00-05:00": at("02-03 14:30"),
        "2026-02-03T09:30+01": at("02-03 08:30"),
        "2026-02-03 09:30": at("02-03 09:30"),
        "2026-03-08 02:30:00.5": at("03-08 02:30:00.5"),
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert applied(times.parse_instant, expected) == expected


def test_utc_conversions_ignore_session_time_zone(applied):
    naive_times = [
        naive_datetime("03-08 02:30"),
        naive_datetime("11-01 01:30"),
        naive_datetime("11-01 06:30"),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    utc_times = [naive_time.replace(tzinfo=UTC) for naive_time in naive_times]
    assert applied(times.utc_instant, naive_times, "timestamp_ntz") == dict(
        zip(naive_times, utc_times)
    )
    assert applied(times.utc_wall_clock, utc_times, "timestamp") == dict(
        zip(utc_times, naive_times)
    )


def test_utc_date_uses_utc_day_boundaries(applied):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    expected = {
        at("02-03 00:00"): date(2026, 2, 3),
        at("02-03 23:59"): date(2026, 2, 3),
    }
    expected[before_epoch] = date(1969, 12, 31)
    assert applied(times.utc_date, expected, "timestamp") == expected


def test_floor_timestamp_ntz(applied):
    expected = {
        naive_datetime("03-08 02:34:59.9"): naive_datetime("03-08 02:30"),
        naive_datetime("03-08 02:35"): naive_datetime("03-08 02:35"),
        None: None,
    }
    assert (
        applied(
            lambda ts: times.floor_timestamp_ntz(ts, 5 * times.MINUTE),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_iso_timestamp_always_includes_microseconds(applied):
    expected = {
        at("02-18 14:30:12.5"): "2026-02-18T14:30:12.500000+00:00",
        at("03-08 02:30"): "2026-03-08T02:30:00.000000+00:00",
        None: None,
    }
    assert applied(times.iso_timestamp, expected, "timestamp") == expected
