"""Tests for sequence packing: lossless token round trips, and plans compared with the optimum and best-fit decreasing."""

import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tapewright.llm.configurations import (
    SOLVER_SCHEDULES,
    solve_knapsack,
    plan_sequences,
    solve_fractional_cover,
)
from tapewright.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from tapewright.llm.queries import WORD_TOKENIZER, packed_pieces
from tests.building import collect_dict, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    make_documents,
    read_sample_documents,
)


def count_gapless_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_query_packs_all_chunks_into_near_minimal_sequence_count(
    spark, medium_dir, tokenize
):
    docs = read_sample_documents(medium_dir)
    expected = []
    for doc, ids in zip(docs, tokenize([doc["text"] for doc in docs])):
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            chunk = np.array([*ids, 0][start : start + 2048], "<u4")
            expected.append(
                (doc["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
    rows = collect_tuples(packed_pieces(spark, medium_dir))
    assert sorted(row[:5] for row in rows) == sorted(expected)
    n_sequences = count_gapless_sequences(
        [(row[5], row[6], row[3]) for row in rows], 2048
    )
    assert n_sequences <= math.ceil(sum(row[3] for row in rows) / 2048) + 1


def test_documents_round_trip_through_assembled_sequences(spark, tokenize):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 14,
        "a " * 15,
        "a " * 16,
        "a " * 31,
        long_text(1, 20_000),
    ]
    docs = make_documents(spark, texts).withColumns(
        {"ids": lit("own"), "start": lit("own")}
    )
    packed = pack(
        tokenize_and_chunk(docs, WORD_TOKENIZER, end_id=70_000, capacity=16),
        capacity=16,
    )
    sequences = collect_dict(assemble_sequences(packed), "sequence_id", "ids")
    restored = defaultdict(list)
    for doc_id, start, length, sequence_id, offset in sorted(
        collect_tuples(packed.drop("piece", "ids"))
    ):
        assert start == len(restored[doc_id]) and start % 16 == 0
        restored[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert list(restored.values()) == [[*ids, 70_000] for ids in tokenize(texts)]


def test_packs_duplicates_separately_and_leaves_invalid_lengths_unassigned(frame):
    rows = [(3, "own", "replaced")] * 100 + [
        (length, "own", "replaced") for length in (1, None, 0, -1, 11)
    ]
    packed = collect_tuples(
        pack(frame("length int, rank string, offset string", rows), capacity=10)
    )
    assert Counter(row[:2] for row in packed) == Counter(row[:2] for row in rows)
    assert {
        length for length, _, *placement in packed if placement == [None, None]
    } == {None, 0, -1, 11}
    assert (
        count_gapless_sequences(
            [
                (*placement, length)
                for length, _, *placement in packed
                if length in (1, 3)
            ],
            10,
        )
        == 34
    )


def test_knapsack_pricing_finds_max_weight_configuration():
    weights = (
        np.random.default_rng(2).random(41)
        * np.arange(41)
        * (np.arange(41) % 3 == 1)
        * (np.arange(41) > 2)
    )

    @cache
    def compute_max_weight(capacity: int) -> float:
        return max(
            (
                weights[length] + compute_max_weight(capacity - length)
                for length in range(1, capacity + 1)
            ),
            default=0,
        )

    assert solve_knapsack(weights)[0] == pytest.approx(
        [compute_max_weight(capacity) for capacity in range(41)]
    )


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 256), (50, 110), (1, 20), (129, 256)]
)
def test_plans_meet_demand_and_are_within_tolerance_of_best_fit_decreasing(
    shortest, longest
):
    rng = random.Random(3)
    lengths = [rng.randint(shortest, longest) for _ in range(5_000)]
    plan = plan_sequences(Counter(lengths), 256)
    assert Counter(
        length for configuration in plan.elements() for length in configuration
    ) == Counter(lengths)
    assert max(map(sum, plan)) <= 256
    assert plan.total() <= 1.001 * best_fit_decreasing(lengths, 256)


def test_linear_program_finds_optimum_where_best_fit_decreasing_is_suboptimal():
    demand = {51: 6 * 10**10, 27: 6 * 10**10, 26: 6 * 10**10, 23: 12 * 10**10}
    assert sum(
        solve_fractional_cover(demand, 100, SOLVER_SCHEDULES[0]).values()
    ) == pytest.approx(9 * 10**10)
    assert plan_sequences(demand, 100).total() == 9 * 10**10
    assert best_fit_decreasing([51, 27, 26, 23, 23] * 6, 100) == 11
