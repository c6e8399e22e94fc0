"""Stopping a job between its writes, as a lost machine would."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class Stopped(Exception):
    """The made-up failure with which a test stops a job."""


@contextmanager
def stop_where(is_last: Callable[[str], bool]) -> Iterator[None]:
    """Let each Parquet write finish, and fail straight after one whose path ``is_last`` accepts."""
    write = DataFrameWriter.parquet

    def write_then_stop(writer: DataFrameWriter, path: str, **options) -> None:
        write(writer, path, **options)
        if is_last(path):
            raise Stopped

    with patch.object(DataFrameWriter, "parquet", write_then_stop):
        yield


def fail_after_writes(writes: int) -> AbstractContextManager:
    """Let that many Parquet writes finish, and fail straight after the last of them."""
    done = count(1)
    return stop_where(lambda _: next(done) == writes)


def retry_with_injected_failures(job: Callable[[], object]) -> int:
    """Stop a job after each of its writes in turn, and retry it until it ends. Returns the stops.

    A retry skips the writes that have ended, so a write is known by its path, without any random part.
    """
    stops, writes = Counter(), Counter()

    def is_new(path: str) -> bool:
        place = re.sub("[0-9a-f]{32}", "", path)
        writes[place] += 1
        is_further = writes[place] > stops[place]
        stops[place] += is_further
        return is_further

    while True:
        writes.clear()
        try:
            with stop_where(is_new):
                job()
            return stops.total()
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
