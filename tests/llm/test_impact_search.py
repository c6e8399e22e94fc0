"""Tests for top-k vector search, compared with brute-force scoring of all pairs."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tapewright.llm.impact_search import ImpactIndex, Shard, quantize
from tests.building import collect_tuples

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [1, 40, 10**9])
def test_top_k_is_exact_across_shards_and_blocks(frame, largest):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(8)])
        for vec_id in range(-50, 700)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(700, 1_000)]
    rows += [(1_000, [0] * 8), (1_020, []), (1_040, [largest]), (1_060, [1] * 9)]
    queries = [row for row in rows if row[0] % 20 == 0]
    result_df = ImpactIndex(frame(SCHEMA, rows), shard_components=4_000).search(
        frame(SCHEMA, queries), 3, 250
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(queries, rows, 3)


def test_distinguishes_scores_beyond_double_precision(frame):
    rows = [(vec_id, [2**30, vec_id]) for vec_id in range(1, 100)]
    result_df = ImpactIndex(frame(SCHEMA, rows)).search(
        frame(SCHEMA, [(0, [2**31, 1])]), 2
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 99, 2**61 + 99),
        (0, 2, 98, 2**61 + 98),
    ]


def test_overflowing_scores_are_clamped_to_long_range(frame):
    rows = [
        (1, [2**40, 1 - 2**40]),
        (2, [2**50, 0]),
        (3, [2**60, 0]),
        (4, [-(2**60), 0]),
    ]
    result_df = ImpactIndex(frame(SCHEMA, rows)).search(
        frame(SCHEMA, [(0, [2**40, 2**40])]), 9
    )
    assert [row[2:] for row in sorted(collect_tuples(result_df))] == [
        (2, 2**63 - 1),
        (3, 2**63 - 1),
        (1, 2**40),
        (4, -(2**63)),
    ]


def test_stores_one_row_group_per_shard(frame):
    shards = ImpactIndex(
        frame(SCHEMA, [(vec_id, [vec_id]) for vec_id in range(200)]),
        shard_components=100,
    ).shards
    assert (
        sum(pq.read_metadata(path).num_row_groups for path in shards.inputFiles())
        == shards.count()
        == 10
    )


def test_skips_invalid_rows_and_ranks_duplicates_separately(frame):
    rows = [
        (0, [1.0, -0.01]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.0, 0.0]),
        (None, [1.0, 1.0]),
        (3, None),
    ]
    rows += [
        (4 + i, [1.0, invalid])
        for i, invalid in enumerate([None, float("nan"), float("-inf"), 1e30])
    ]
    embeddings = frame("vec_id long, embedding array<float>", rows).withColumn(
        "shard", lit("own")
    )
    vectors = embeddings.withColumn("vector", quantize("embedding", 64))
    assert sorted(collect_tuples(ImpactIndex(vectors).search(vectors, 20))) == [
        *[(0, 1, 1, 2016), (0, 2, 1, 2016), (0, 3, 2, 0)],
        *[(1, 1, 0, 2016), (1, 2, 2, 0)],
        *[(2, 1, 0, 0), (2, 2, 1, 0), (2, 3, 1, 0)],
    ]


def test_index_without_postings_ranks_by_id(frame):
    index = ImpactIndex(frame(SCHEMA, [(3, []), (1, []), (2, [])]))
    assert sorted(collect_tuples(index.search(frame(SCHEMA, [(2, [5])]), 5))) == [
        (2, 1, 1, 0),
        (2, 2, 3, 0),
    ]


def test_candidate_search_terminates_early(frame):
    rows = [
        (vec_id, [1_000 if vec_id < 3 else vec_id % 8, vec_id % 5])
        for vec_id in range(400)
    ]
    shard = Shard(ImpactIndex(frame(SCHEMA, rows)).shards.toArrow())
    results = {
        query: rest
        for query, *rest in shard.possible_members(
            np.array([-1, -2]), np.array([[1, 0], [-1, 0]]), 2
        )
    }
    assert (results[0][0], results[0][1].tolist()) == (1, [0, 1, 2])
    assert results[1][0] == 4
