"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tapewright.llm.arrays import VectorizedCache, find_words, hash_words
from tapewright.llm.tasks import BATCH_BYTES, map_texts, get_text_buffers, slice_texts
from tests.llm.texts import EDGE_CASE_TEXTS, random_texts


def test_words_respect_text_boundaries_and_hashes_cover_all_bytes():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + random_texts(
        1, ["a", "b", "\0", "aaaaaaaa", " ", "\n"], 500, 12
    )
    data, offsets = get_text_buffers(pa.array(["skipped", *texts])[1:])
    starts, lengths = find_words(data, offsets)
    words = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    assert words == [word for text in texts for word in text.encode().split()]
    hashes = hash_words(data, starts, lengths).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_vectorized_cache_computes_each_key_once_across_resizes():
    cache = VectorizedCache()
    computed_keys = []
    rng = np.random.default_rng(1)

    def triple_with_cache(keys: np.ndarray) -> np.ndarray:
        return cache.get(
            keys, lambda misses: computed_keys.extend(keys[misses]) or 3 * keys[misses]
        )

    for _ in range(6):
        keys = rng.integers(-20_000, 20_000, 9_000) << 32
        assert (triple_with_cache(keys) == 3 * keys).all()
    assert len(computed_keys) == len(set(computed_keys)) == len(cache)


def test_slice_texts_preserves_order_and_never_splits_a_text():
    texts = ["a" * 3, None, "b" * 50, "c" * 4, "d" * 4, "", "e" * 9]
    chunks = [chunk.to_pylist() for chunk in slice_texts(pa.array(texts), 10)]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert all(sum(map(len, chunk[:-1])) < 10 for chunk in chunks)


def test_map_texts_limits_batch_size_for_large_partitions(spark):
    def get_batch_sizes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(0, 3_000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    (max_batch_bytes,) = texts_df.agg(
        F.max(map_texts("text", get_batch_sizes, "long", slice_bytes=2**30))
    ).first()
    assert max_batch_bytes < 1.01 * BATCH_BYTES
