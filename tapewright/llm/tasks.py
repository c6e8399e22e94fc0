"""Helpers for running vectorized code on the executors over size-bounded slices of texts."""

import os
import threading
import zipfile
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tapewright.llm.arrays import lengths_to_offsets
from tapewright.llm.frames import sanitize_utf8

# Vectorized code allocates many bytes per byte of text. This slice size keeps the working set in the CPU cache.
SLICE_BYTES = 2**19
# Arrow batch size, unless the session sets one. Several copies of each batch and its result are held off-heap.
BATCH_BYTES = 2**23

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ship_library_lock = threading.Lock()


def prepare_session() -> None:
    """Configure the active session to run this package's functions in Python workers."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Clean a text column with ``sanitize_utf8`` and apply ``func`` to it as an Arrow UDF, one slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in slice_texts(texts, slice_bytes)]
        )

    prepare_session()
    return arrow_udf(apply_in_slices, return_type)(sanitize_utf8(text))


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Split an array of texts by byte size using ``slices``. Nulls become empty strings."""
    texts = texts.fill_null("")
    return [
        texts[row_slice]
        for row_slice in slices(pc.binary_length(texts).to_numpy(), slice_bytes)
    ]


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Group rows into consecutive slices. Rows are never split, so a slice's last row may take it over the limit."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if set.

    The contents are serialized with the tasks, so only the driver needs the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    package = Path(__file__).parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package.name}-tasks.zip"
    )
    with _ship_library_lock:
        if not archive.exists():
            archive.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive, "w") as zip_file:
                for source in package.rglob("*.py"):
                    zip_file.writestr(
                        source.relative_to(package.parent).as_posix(),
                        source.read_bytes(),
                    )
            spark.sparkContext.addPyFile(archive.as_uri())
