"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

The index is partitioned into shards of bounded size. Within a shard, each dimension's postings are split into
segments by quantised impact, the bit length of the weight. A block of queries scans the segments of all dimensions
in descending impact order. A query terminates early once the bounds on the unread postings leave only a few top-k
candidates, which are then rescored exactly (Anh and Moffat, 2006).
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tapewright.llm.arrays import concat_ranges
from tapewright.llm.tasks import prepare_session
from tapewright.sources.scratch import materialize

SHARD_COMPONENTS = 2**19
BLOCK_COMPONENTS = 2**19
# Stop scanning once at most this many candidates remain per requested result.
RESCORED_PER_MEMBER = 16

_QUERY_BATCH_SIZE = 64
# Fixed per-vector overhead, in components, used when sizing shards and blocks.
_ROW_OVERHEAD_COMPONENTS = 4
# Tolerance for floating-point error, relative to the product of the two vectors' norms.
_ROUNDING_TOLERANCE = 1e-9
_MAX_SAFE_SCORE = 2.0**62
_SHARD_SCHEMA = """shard long, ids array<long>, copies array<long>, vectors array<array<long>>,
    segments array<struct<impact: int, dimension: int, rows: array<int>, weights: array<double>>>"""
_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, copies long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or to null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


class ImpactIndex:
    """An index over rows with a ``vec_id`` and an integer ``vector``, materialised in shared storage.

    Rows with a null id, vector or component are excluded, both as candidates and as queries. Missing components
    are treated as 0, so an empty vector scores 0. Scores are clamped to the range of a long. Other columns are
    ignored.
    """

    def __init__(self, vectors: DataFrame, shard_components: int = SHARD_COMPONENTS):
        prepare_session()
        deduplicated = (
            _usable(vectors)
            .groupBy("vec_id", "vector")
            .agg(F.count("*").alias("copies"))
        )
        self._n_shards = _compute_num_partitions(vectors, shard_components)
        by_shard = deduplicated.withColumn(
            "shard", _hash_partition_id(self._n_shards)
        ).groupBy("shard")
        self.shards = materialize(
            by_shard.applyInArrow(_index_shard, _SHARD_SCHEMA), large_rows=True
        )

    def search(
        self, queries: DataFrame, k: int, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Rows with the query's own id are excluded, and ties go to the smaller id. Duplicate index rows each take a
        rank, but queries are deduplicated. Each (query block, shard) pair is cogrouped and emits up to ``k`` rows
        per query.
        """
        n_blocks = _compute_num_partitions(queries, block_components)
        blocks = _usable(queries).distinct()
        blocks = blocks.withColumns(
            {"query_hash": xxhash64("vector"), "block": _hash_partition_id(n_blocks)}
        )
        n_tasks = min(
            n_blocks * self._n_shards,
            16 * int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

        def replicate_and_group(df: DataFrame, key_col: str, count: int) -> GroupedData:
            replicated = df.withColumn(
                key_col, explode(sequence(lit(0).cast("long"), lit(count - 1)))
            )
            return replicated.repartition(n_tasks, "block", "shard").groupBy(
                "block", "shard"
            )

        cogrouped = replicate_and_group(blocks, "shard", self._n_shards).cogroup(
            replicate_and_group(self.shards, "block", n_blocks)
        )
        hits = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), _HIT_SCHEMA
        )
        hits = hits.withColumn(
            "copies", explode(sequence(lit(1), least("copies", lit(k))))
        )
        rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
            desc("score"), "vec_id"
        )
        ranked = hits.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


class Shard:
    """An in-memory index shard with rows sorted by id."""

    def __init__(self, stored: pa.Table):
        self.ids, self.copies = (
            stored[name][0].values.to_numpy() for name in ("ids", "copies")
        )
        self.vectors = _to_matrix(stored["vectors"][0].values)
        self._segments = stored["segments"][0].values
        impacts = self._segments.field("impact").to_numpy()
        self._tiers = list(
            pairwise([*np.flatnonzero(np.diff(impacts, prepend=-1)), len(impacts)])
        )
        self._read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        # Each row's residual norm after each tier. By Cauchy-Schwarz, it bounds the remaining tiers' contribution.
        squared_norms = np.zeros((len(self._tiers) + 1, len(self.ids)))
        for tier in reversed(range(len(self._tiers))):
            _, rows, weights = self._postings(tier)
            squared_norms[tier] = squared_norms[tier + 1] + np.bincount(
                rows, weights**2, len(self.ids)
            )
        self._unread_lengths = np.sqrt(
            squared_norms[1:]
        ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms[0])
        self._longest = np.sqrt(squared_norms.max())

    def possible_members(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (query index, number of tiers scanned, top-k candidate rows) for each query."""
        active = np.arange(len(ids))
        is_non_self = ids[:, None] != self.ids
        queries = queries.astype(float)
        norms = np.linalg.norm(queries, axis=1)
        scores = np.where(is_non_self, 0.0, -np.inf)
        is_candidate = is_non_self
        kth = -min(k, len(self.ids))
        for tier, residual_norms in enumerate(self._unread_lengths):
            dimensions, weights = self._read_tier(tier)
            scores += queries[np.ix_(active, dimensions)] @ weights
            error_bounds = np.outer(norms[active], residual_norms)
            thresholds = np.partition(scores - error_bounds, kth, axis=1)[:, [kth]]
            thresholds[np.abs(thresholds) > _MAX_SAFE_SCORE] = -np.inf
            is_candidate = (scores + error_bounds >= thresholds) & is_non_self[active]
            is_done = np.count_nonzero(is_candidate, axis=1) <= RESCORED_PER_MEMBER * k
            for query_idx, row_mask in zip(active[is_done], is_candidate[is_done]):
                yield query_idx, tier + 1, np.flatnonzero(row_mask)
            active = active[~is_done]
            scores = scores[~is_done]
            is_candidate = is_candidate[~is_done]
            if not len(active):
                return
        # All tiers have been scanned, so the remaining queries have many rows tied at rank k.
        for query_idx, row_mask in zip(active, is_candidate):
            yield query_idx, len(self._tiers), np.flatnonzero(row_mask)

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products with ``rows``, falling back to Python integers if a long could overflow."""
        vectors = self.vectors[rows]
        if np.linalg.norm(query) * self._longest < _MAX_SAFE_SCORE:
            return vectors @ query
        return (
            (vectors.astype(object) @ query.astype(object))
            .clip(-(2**63), 2**63 - 1)
            .astype(np.int64)
        )

    def _postings(self, tier: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an impact tier's postings as arrays of segment index within the tier, row index and weight."""
        segments = self._segments[slice(*self._tiers[tier])]
        rows = segments.field("rows")
        weights = segments.field("weights")
        segment_indices = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows).to_numpy()
        )
        return segment_indices, rows.flatten().to_numpy(), weights.flatten().to_numpy()

    def _read_tier(self, tier: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a tier's dimensions and dense weight matrix, so one matrix product can score a batch of queries."""
        if tier not in self._read:
            dimensions = (
                self._segments[slice(*self._tiers[tier])].field("dimension").to_numpy()
            )
            segment_indices, rows, weights = self._postings(tier)
            dense_weights = np.zeros((len(dimensions), len(self.ids)))
            dense_weights[segment_indices, rows] = weights
            self._read[tier] = dimensions, dense_weights
        return self._read[tier]


def _usable(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )


def _compute_num_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    count, width = vectors.agg(
        F.count("vector"), zeroifnull(F.max(array_size("vector")))
    ).first()
    return max(
        1,
        math.ceil(
            count * (width + _ROW_OVERHEAD_COMPONENTS) / components_per_partition
        ),
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(parts))


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids, copies, vectors = (
        rows[name].combine_chunks() for name in ("vec_id", "copies", "vector")
    )
    by_dimension = _to_matrix(vectors).T
    dimensions, row_indices = (
        indices.astype(np.int32) for indices in np.nonzero(by_dimension)
    )
    weights = by_dimension[dimensions, row_indices].astype(float)
    _, impacts = np.frexp(weights)
    order = np.argsort(-impacts.astype(np.int8), kind="stable")
    impacts = impacts[order]
    dimensions = dimensions[order]
    starts = np.flatnonzero(
        np.diff(impacts, prepend=-1) | np.diff(dimensions, prepend=-1)
    )
    offsets = np.append(starts, len(order)).astype(np.int32)
    postings = [
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (row_indices, weights)
    ]
    segments = pa.StructArray.from_arrays(
        [impacts[starts], dimensions[starts], *postings],
        ["impact", "dimension", "rows", "weights"],
    )
    columns = {"ids": ids, "copies": copies, "vectors": vectors, "segments": segments}
    shard_row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    return pa.table({"shard": rows["shard"][:1]} | shard_row)


def _search_shard(block: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((5, 0), np.int64)]
    if len(block) and len(stored):
        shard = Shard(stored)
        for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            ids = batch["vec_id"].to_numpy()
            hashes = batch["query_hash"].to_numpy()
            queries = _to_matrix(batch["vector"], shard.vectors.shape[1])
            for query_idx, _, rows in shard.possible_members(ids, queries, k):
                scores = shard.scores(queries[query_idx], rows)
                top_k = np.argsort(-scores, kind="stable")[:k]
                columns = (
                    ids[query_idx],
                    hashes[query_idx],
                    shard.ids[rows[top_k]],
                    shard.copies[rows[top_k]],
                    scores[top_k],
                )
                hits.append(np.array(np.broadcast_arrays(*columns)))
    return pa.table(
        list(np.hstack(hits)), ["query_id", "query_hash", "vec_id", "copies", "score"]
    )
