"""Document fingerprints built from the phrase hashes of a locally consistent parse.

A fingerprint has the format ``<root>:<sample>``. The root is the hash of the full text, as 16 hex digits. The
sample is a bottom-k sketch of the phrase hashes from all levels, as 8 digits each. A shared passage produces the
same interior hashes regardless of its offset, so the samples estimate the overlap between texts.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    coalesce,
    endswith,
    lit,
    regexp_extract_all,
    sort_array,
    substring_index,
    try_divide,
    when,
)

from tapewright.llm.arrays import lengths_to_offsets, sorted_distinct
from tapewright.llm.phrase_parsing import parse
from tapewright.llm.tasks import map_texts

SAMPLE_SIZE = 96
# Shorter phrases are syllables and common words, which also match between unrelated texts.
MIN_PHRASE_LENGTH = 5

_SLICE_BYTES = 2**17
_PHRASES_TYPE = "array<struct<level: long, start: long, end: long, name: long>>"


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add a fingerprint column. It depends only on the text, so identical texts get identical fingerprints.

    Null or empty text gets an all-zero root and an empty sample. Preserves all rows, requires no shuffle, and
    overwrites the ``into`` column if it exists.
    """
    return docs.withColumn(
        into,
        map_texts(
            text, partial(_fingerprint_batch, sample_size), "string", _SLICE_BYTES
        ),
    )


def estimate_similarity(
    left: Column | str, right: Column | str, sample_size: int = SAMPLE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The smallest hashes in the union of both samples are a uniform sample of all phrases. Returns 1 for equal
    fingerprints and null if either is null.
    """

    def extract_hashes(fingerprint: Column | str) -> Column:
        return regexp_extract_all(substring_index(fingerprint, ":", -1), lit(".{8}"), 0)

    union_sample = F.slice(
        sort_array(array_union(extract_hashes(left), extract_hashes(right))),
        1,
        sample_size,
    )
    intersection = array_intersect(
        array_intersect(union_sample, extract_hashes(left)), extract_hashes(right)
    )
    both_empty = endswith(left, lit(":")) & endswith(right, lit(":"))
    return coalesce(
        try_divide(array_size(intersection), array_size(union_sample)),
        when(both_empty, 1.0),
    )


def extract_phrases(
    text: Column | str, least_length: int = MIN_PHRASE_LENGTH
) -> Column:
    """Return all phrases of at least ``least_length`` code points as zero-based ``(level, start, end, name)`` spans.

    Join on ``name``, the phrase hash, to locate passages shared between documents. Null text has no phrases.
    """
    return map_texts(
        text, partial(_extract_phrases_batch, least_length), _PHRASES_TYPE, _SLICE_BYTES
    )


def _fingerprint_batch(sample_size: int, texts: pa.Array) -> pa.Array:
    roots = np.zeros(len(texts), np.uint64)
    entries = [np.empty(0, np.int64)]
    for level in parse(texts.to_pylist()):
        is_root = np.repeat(level.counts == 1, level.counts)
        roots[level.texts[level.counts == 1]] = level.names[is_root]
        selected = np.flatnonzero(is_root | (level.lengths >= MIN_PHRASE_LENGTH))
        doc_indices = np.repeat(level.texts, level.counts)[selected]
        entries.append(doc_indices << 32 | (level.names[selected] >> 32).view(np.int64))
    entries = sorted_distinct(np.concatenate(entries))
    hashes = entries.astype(">u4")
    offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << 32).tolist()
    samples = (
        hashes[start:end][:sample_size].tobytes().hex()
        for start, end in pairwise(offsets)
    )
    return pa.array(
        [f"{root:016x}:{sample}" for root, sample in zip(roots.tolist(), samples)],
        pa.string(),
    )


def _extract_phrases_batch(least_length: int, texts: pa.Array) -> pa.Array:
    phrases = [np.empty((5, 0), np.int64)]
    for height, level in enumerate(parse(texts.to_pylist()), start=1):
        phrase_offsets = lengths_to_offsets(level.lengths)
        starts = phrase_offsets[:-1] - np.repeat(
            phrase_offsets[lengths_to_offsets(level.counts)[:-1]], level.counts
        )
        doc_indices = np.repeat(level.texts, level.counts)
        columns = (
            doc_indices,
            height,
            starts,
            starts + level.lengths,
            level.names.view(np.int64),
        )
        phrases.append(
            np.array(np.broadcast_arrays(*columns))[:, level.lengths >= least_length]
        )
    phrases = np.hstack(phrases)
    doc_indices, *columns = phrases[:, np.argsort(phrases[0], kind="stable")]
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["level", "start", "end", "name"])
    )
