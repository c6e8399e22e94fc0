"""Convert the quote poller's wide-format frames to bars and tick messages.

Each frame row has ``poll_id``, ``polled_at`` and ``bar_time``, plus five columns per ticker, named
``<ticker>_open`` through ``<ticker>_volume``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    to_json,
)

from tapewright.functions.numbers import finite_or_null
from tapewright.functions.times import iso_timestamp, utc_date
from tapewright.models.prices import MEASURE_KEYS
from tapewright.operators.joins import find_orphan_rows
from tapewright.operators.rows import latest_per_key, nan_to_null
from tapewright.sources.folders import Folder, unique_name
from tapewright.sources.logs import AppendLog
from tapewright.sources.scratch import materialize
from tapewright.sources.topics import Sink


def get_frame_tickers(frames: DataFrame) -> list[str]:
    """Return the tickers that have columns in the frames, in uppercase."""
    column_names = [name.upper() for name in frames.columns]
    return [
        name.removesuffix("_CLOSE") for name in column_names if name.endswith("_CLOSE")
    ]


def unpivot_bars(frames: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per frame row and ticker, with ``id_columns``. Keeps empty bars and converts NaN to null."""
    bar_structs = [
        struct(
            lit(ticker).alias("ticker"),
            *(
                col(f"`{ticker}_{key}`".lower()).alias(name)
                for name, key in MEASURE_KEYS.items()
            ),
        )
        for ticker in get_frame_tickers(frames)
    ]
    return nan_to_null(
        frames.select(*id_columns, inline(array(*bar_structs))), list(MEASURE_KEYS)
    )


def build_bar_history(frames: DataFrame) -> DataFrame:
    """Return the most recently polled version of each bar, with the number of polls that included its minute."""
    latest_frame = max_by(struct(*frames.columns), struct("polled_at", "poll_id"))
    per_minute = frames.groupBy("bar_time").agg(
        latest_frame.alias("frame"), count("*").alias("times_seen")
    )
    bars = unpivot_bars(
        per_minute.select("frame.*", "times_seen"),
        ["bar_time", "poll_id", "times_seen"],
    )
    return bars.select("ticker", "bar_time", *MEASURE_KEYS, "poll_id", "times_seen")


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per ticker from a long-format history, even if that bar is empty."""
    return nan_to_null(
        latest_per_key(bars, ["ticker"], ["bar_time"]), list(MEASURE_KEYS)
    )


def build_tick_snapshot(frames: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Return each poll's latest bar for the given tickers. Tickers missing from the frames are omitted."""
    latest_rows = latest_per_key(frames, ["poll_id"], ["bar_time"])
    return unpivot_bars(latest_rows, ["polled_at", "bar_time"]).filter(
        col("ticker").isin(list(tickers))
    )


def build_tick_envelopes(bars: DataFrame) -> DataFrame:
    """Serialize polled bars as JSON messages in ``value``. Missing measures are written as explicit JSON nulls."""
    tick = struct(
        *(finite_or_null(col(name)).alias(key) for name, key in MEASURE_KEYS.items()),
        "ticker",
        iso_timestamp("bar_time", separator=" ", decimals=0).alias("event_time"),
        iso_timestamp("polled_at", zone="").alias("processing_time"),
    )
    return bars.select(to_json(tick, {"ignoreNullFields": "false"}).alias("value"))


def publish_ticks(frames: DataFrame, tickers: Sequence[str], sink: Sink) -> None:
    """Publish one message per poll and ticker. A bar is republished if it is still the latest in a later poll."""
    sink.send(build_tick_envelopes(build_tick_snapshot(frames, tickers)))


def publish_new_polls(
    frames: DataFrame, tickers: Sequence[str], sink: Sink, state_folder: Folder
) -> None:
    """Run ``publish_ticks`` for polls not yet recorded in ``state_folder``, regardless of their age.

    Delivery is at-least-once: polls are recorded after they are sent, so a failure in between causes duplicates.
    """
    published = AppendLog(
        state_folder,
        "poll_id bigint, polled_at timestamp",
        utc_date("polled_at"),
        rebalanced=True,
    )
    latest_rows = latest_per_key(frames, ["poll_id"], ["bar_time"])
    new_polls = materialize(
        find_orphan_rows(latest_rows, "poll_id", published.read(), "poll_id")
    )
    if not new_polls.isEmpty():
        publish_ticks(new_polls, tickers, sink)
        published.append(new_polls, unique_name("polls"))
