"""Tests for near-duplicate grouping, compared with brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tapewright.llm.minhash import SimilarityConfig
from tapewright.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tapewright.operators import sizing
from tests.building import collect_multiset, collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, long_text, make_documents, words


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus with edits above and below the threshold, a transitive chain, a shared passage and duplicates."""
    rng = random.Random(1)
    base = words(1, 200)
    chain = words(2, 500)
    passage = words(3, 80)
    texts = []
    for _ in range(200):
        edited = list(base)
        for position in rng.sample(range(0, 200, 10), rng.randint(1, 9)):
            edited[position] = rng.choice(["one", "other"])
        texts.append(edited)
    texts += [chain[start : start + 104] for start in range(0, 390, 8)]
    texts += [passage + words(100 + i, 4 + i) for i in range(40)]
    # Subsets with 17 and 16 of 20 shingles give Jaccard similarities of exactly 85 and 80 percent.
    texts += [
        words(seed, 24)[:length]
        for seed, prefix_length in ((4, 21), (5, 20))
        for length in (24, prefix_length)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "a b c d",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "block_shingles", "broadcast_bytes"),
    [(85, 10**6, sizing.BROADCAST_BYTES), (80, 5_000, 0)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, percent, block_shingles, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    texts = make_near_duplicate_corpus()
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(percent), block_shingles
    )
    assert sorted(collect_tuples(groups)) == brute_force_near_duplicates(texts, percent)


def test_handles_null_ids_duplicate_ids_and_long_common_prefixes(frame):
    prefix = long_text(6, 100_000)
    rows = [(None, "a b"), (5, "A B"), (5, "A B"), (5, "c"), (4, "c"), (None, "d")]
    rows += [(7, prefix), (8, prefix + " end"), (9, f"{prefix} {long_text(7, 40_000)}")]
    groups = find_near_duplicate_groups(
        frame("doc_id long, text string", rows).withColumn("node", lit("own"))
    )
    assert collect_multiset(groups.drop("n_shingles")) == Counter(
        [
            (None, 5, False),
            (5, 5, True),
            (5, 5, True),
            (5, 4, False),
            (4, 4, True),
            (None, None, True),
        ]
        + [(7, 7, True), (8, 7, False), (9, 9, True)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    expected = [
        (1, "a b", "x", 1),
        (3, None, "x", 1),
        (3, None, "x", 1),
        (4, "", "x", 1),
        (None, "c", "x", 1),
    ]
    duplicates = [(1, "a b", "x", 1), (2, "A b", "y", 2), (None, "a b", "y", 2)]
    docs = frame(
        "doc_id long, text string, row_key string, place int", expected + duplicates
    )
    assert collect_multiset(drop_near_duplicates(docs)) == Counter(expected)


def test_minhash_collisions_have_binomial_mean_and_std():
    config = SimilarityConfig(85)
    texts = [
        " ".join(words(seed, 24)[:length])
        for seed in range(2_000)
        for length in (24, 21)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(96 * 0.85, abs=0.3)
    assert matches.std() == pytest.approx(np.sqrt(96 * 0.85 * 0.15), abs=0.2)
    assert matches.min() >= config.least_matches == 63


def test_rejects_signature_too_short_for_false_negative_rate():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=50, coordinates=8)
