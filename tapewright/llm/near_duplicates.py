"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index the remaining documents by ``key``, a (coordinate, value) pair, and count the length of each posting list.
3. Apply prefix filtering. Sort each document's keys by ascending posting list length. Two documents that match in
   T coordinates still share a key after each drops its T - 1 longest lists. The remaining keys form the prefix.
   Most documents share no prefix key with any other and need no further work.
4. Partition the candidates into blocks of bounded size by the longest posting list in their prefix. Each task
   counts collisions within a block, verifies pairs with at least T on their full shingle sets, and returns only
   the component merges. A highly similar group of any size becomes one component here, at linear cost.
5. For posting lists that still span several components, repeat the comparison across blocks that share a list.
   Only this step can be superlinear: a text that narrowly misses a group must be compared with all its members.

Document pairs are never materialized as rows, and no posting list is capped or sampled.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tapewright.llm.frames import size_aware_join, get_unique_column_name
from tapewright.llm.minhash import SKETCH_TYPE, SimilarityConfig, merge_components
from tapewright.llm.tasks import map_texts
from tapewright.operators.components import stars
from tapewright.operators.joins import lookup
from tapewright.sources.scratch import interim_tables, materialize

# Upper bound on the average number of shingles per block. A task holds up to three blocks' worth.
BLOCK_SHINGLES = 500_000

Materializer = Callable[[DataFrame], DataFrame]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's
    own id. Null texts and texts without words match nothing. Each input row yields one output row based on its own
    text, even if its id is duplicated. A null id is chosen only if the group has no other. Other columns are ignored.
    """
    return _compute_duplicate_groups(docs, similarity, block_shingles).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties are broken by a hash of the row's contents. Rows without words are always kept.
    """
    groups = _compute_duplicate_groups(docs, similarity, block_shingles).filter(
        col("n_shingles") > 0
    )
    key_col = get_unique_column_name(docs, "row_key")
    rank_col = get_unique_column_name(docs, "place")
    row_json = to_json(struct("*"))
    canonical_counts = groups.groupBy(col("row_key").alias(key_col)).agg(
        count_if("is_first").alias("firsts")
    )
    duplicate_keys = materialize(canonical_counts.filter(col("firsts") != 1))
    keyed_docs = docs.withColumn(key_col, _row_key())
    tied_docs = size_aware_join(
        keyed_docs,
        duplicate_keys.filter(col("firsts") > 1).select(key_col),
        key_col,
        "left_semi",
    )
    ranked_ties = tied_docs.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(key_col).orderBy(xxhash64(row_json))),
    )
    deduplicated_ties = ranked_ties.filter(col(rank_col) == 1).drop(rank_col)
    return (
        size_aware_join(
            keyed_docs, duplicate_keys.select(key_col), key_col, "left_anti"
        )
        .union(deduplicated_ties)
        .drop(key_col)
    )


def _row_key() -> Column:
    return concat_ws(":", "doc_id", xxhash64("text"))


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts = docs.select("doc_id", "text", _row_key().alias("row_key"))
    sketched_docs = texts.select(
        "doc_id",
        "row_key",
        map_texts("text", similarity.sketch, SKETCH_TYPE).alias("sketch"),
    )
    with interim_tables(docs.sparkSession) as materialize_interim:
        sketches = materialize_interim(
            sketched_docs.select(
                "doc_id",
                "row_key",
                "sketch.*",
                monotonically_increasing_id().alias("node"),
            )
        )
        exact_duplicates = materialize_interim(_find_identical_shingle_sets(sketches))
        candidates = materialize_interim(
            _find_prefix_candidates(
                size_aware_join(
                    sketches, exact_duplicates.select("node"), "node", "left_anti"
                ),
                similarity,
            )
        )
        # Deduplicate by node, since rows with the same id and text fan out in the join.
        candidate_texts = size_aware_join(
            texts, candidates.select("row_key", "node"), "row_key"
        ).dropDuplicates(["node"])
        members = materialize_interim(
            candidate_texts.select("node", "text").join(
                candidates.select("node", "prefix"), "node"
            )
        )
        parent_mappings = _TiledJoin(
            members, similarity, block_shingles, materialize_interim
        ).merges(candidates.drop("row_key"))

        labelled_docs = sketches.select(
            "doc_id", "row_key", "n_shingles", col("node").alias("component")
        )
        for parent_mapping in (exact_duplicates, *parent_mappings):
            labelled_docs = _relabel_components(labelled_docs, parent_mapping)
        canonical_doc = F.min(
            struct(col("doc_id").isNull().alias("is_null"), "doc_id", "row_key")
        ).alias("first")
        return materialize(
            lookup(
                labelled_docs,
                labelled_docs.groupBy("component").agg(canonical_doc),
                "component",
            ).select(
                "doc_id",
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                col("doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
                "row_key",
                (col("row_key") == col("first.row_key")).alias("is_first"),
            )
        )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to its ``parent``, the smallest node with the same shingle set."""
    digests = sketches.filter(col("n_shingles") > 0).select("set_digest", "node")
    digest_groups = digests.groupBy("set_digest").agg(
        F.min("node").alias("parent"), count("*").alias("count")
    )
    duplicates = lookup(
        digests, digest_groups.filter(col("count") > 1), "set_digest", "inner"
    )
    return duplicates.filter(col("node") != col("parent")).select("node", "parent")


def _find_prefix_candidates(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents that share a prefix key, each with its shared keys and estimated task ``load``."""
    postings = sketches.select("node", explode("signature").alias("key"))
    shared_keys = (
        postings.groupBy("key")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    sorted_keys = sort_array(collect_list(struct("length", "key"))).alias("keys")
    keys_by_node = (
        lookup(postings, shared_keys, "key", "inner").groupBy("node").agg(sorted_keys)
    )
    prefix_length = size("keys") - (similarity.least_matches - 1)
    prefixes = keys_by_node.filter(prefix_length > 0).select(
        "node", F.slice("keys.key", 1, prefix_length).alias("prefix")
    )
    load = col("n_shingles") + 2 * similarity.coordinates
    return prefixes.join(sketches.select("node", "row_key", load.alias("load")), "node")


def _relabel_components(df: DataFrame, parent_mapping: DataFrame) -> DataFrame:
    with_parents = size_aware_join(
        df, parent_mapping.withColumnRenamed("node", "component"), "component", "left"
    )
    return with_parents.withColumn("component", coalesce("parent", "component")).drop(
        "parent"
    )


class _TiledJoin:
    """Partitions candidates into tiles of bounded size and self-joins each tile within a task."""

    def __init__(
        self,
        members: DataFrame,
        similarity: SimilarityConfig,
        block_shingles: int,
        stored: Materializer,
    ):
        self._members = members
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._stored = stored

    def merges(self, candidates: DataFrame) -> list[DataFrame]:
        """Return ``node`` to ``parent`` mappings that, applied in order, resolve each group to a single node."""
        candidates = candidates.withColumn("component", col("node"))
        posting_lists = _summarize_posting_lists(candidates, "component")
        block_assignments = self._place(candidates, posting_lists, xxhash64("home.key"))
        parent_mapping = self._join(self._own_tiles(block_assignments))

        candidates = _relabel_components(block_assignments, parent_mapping)
        unresolved_lists = self._stored(
            _summarize_posting_lists(candidates, "component", "block")
        )
        if unresolved_lists.isEmpty():
            return [parent_mapping]
        # Give each main component dedicated blocks, which need no mutual comparison. Non-members share other blocks.
        blocking_key = xxhash64("home.main", col("component") == col("home.main"))
        block_assignments = self._place(candidates, unresolved_lists, blocking_key)
        return [
            parent_mapping,
            self._join(self._shared_tiles(block_assignments, unresolved_lists)),
        ]

    def _place(
        self, candidates: DataFrame, posting_lists: DataFrame, blocking_key: Column
    ) -> DataFrame:
        """Restrict prefixes to ``posting_lists``, then split each blocking key's documents into blocks sized by load."""
        postings_by_node = lookup(
            _postings(candidates), posting_lists, "key", "inner"
        ).groupBy("node", "component", "load")
        longest_list = F.max(struct("length", "key", "main")).alias("home")
        keyed_candidates = (
            postings_by_node.agg(collect_list("key").alias("prefix"), longest_list)
            .withColumn("area", blocking_key)
            .drop("home")
        )
        n_blocks = ceil(F.sum("load") / self._block_shingles)
        key_stats = keyed_candidates.groupBy("area").agg(
            n_blocks.alias("parts"),
            (F.sum("load") / n_blocks).alias("block_load"),
            _most_central_value("node").alias("hub"),
        )
        block = _block_id(pmod(xxhash64("node"), "parts"))
        return self._stored(
            lookup(keyed_candidates, key_stats, "area")
            .withColumn("block", block)
            .hint("rebalance")
        )

    def _own_tiles(self, block_assignments: DataFrame) -> DataFrame:
        """Build one tile per block. Replicate each ``hub`` to all blocks of its ``area`` to connect large groups."""
        is_hub = col("node") == col("hub")
        all_blocks = transform(sequence(lit(0), col("parts") - 1), _block_id)
        return block_assignments.withColumn(
            "tile", explode(when(is_hub, all_blocks).otherwise(array("block")))
        )

    def _shared_tiles(
        self, block_assignments: DataFrame, posting_lists: DataFrame
    ) -> DataFrame:
        """Build tiles that co-locate every pair of blocks with different components in the same posting list.

        The larger block of a pair is the ``host`` and the smaller the ``guest``. Each host's guests are batched to
        about one block's load, so a large block is not replicated for every unmatched document.
        """
        sole_component = when(
            F.min("component") == F.max("component"), F.min("component")
        ).alias("only")
        postings = lookup(_postings(block_assignments), posting_lists, "key", "inner")
        blocks_by_key = postings.groupBy(
            "key", "main", struct("block_load", "block").alias("own")
        ).agg(sole_component)
        non_main_blocks = blocks_by_key.filter("only IS DISTINCT FROM main").selectExpr(
            "key", "own AS other", "only AS other_only"
        )
        block_pairs = blocks_by_key.join(non_main_blocks, "key").filter(
            "(only = other_only) IS NOT TRUE"
        )
        distinct_pairs = block_pairs.selectExpr(
            "greatest(own, other) AS host", "least(own, other) AS guest"
        ).distinct()
        preceding_window = (
            Window.partitionBy("host")
            .orderBy("guest")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        batch_id = floor(
            zeroifnull(F.sum("guest.block_load").over(preceding_window))
            / self._block_shingles
        )
        tiles = distinct_pairs.withColumn("tile", xxhash64("host.block", batch_id))
        tile_blocks = tiles.select(
            "tile", explode(array("host.block", "guest.block")).alias("block")
        ).distinct()
        return block_assignments.join(tile_blocks, "block")

    def _join(self, tile_assignments: DataFrame) -> DataFrame:
        similarity = self._similarity

        def join_tile(tile: pa.Table) -> pa.Table:
            texts = tile["text"].combine_chunks()
            prefixes = tile["prefix"].combine_chunks()
            components = tile["component"].to_numpy()
            parents = merge_components(texts, components, prefixes, similarity)
            return pa.table({"node": components, "parent": parents}).filter(
                components != parents
            )

        tiles = (
            tile_assignments.select("tile", "node", "component")
            .join(self._members, "node")
            .groupBy("tile")
        )
        return stars(tiles.applyInArrow(join_tile, "node long, parent long"))


def _postings(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("key", explode("prefix"))


def _summarize_posting_lists(candidates: DataFrame, *varying_cols: str) -> DataFrame:
    """Return the length and main component of prefix posting lists with multiple values in each of ``varying_cols``."""
    is_unresolved = least(
        lit(True), *(F.min(column) < F.max(column) for column in varying_cols)
    )
    posting_lists = _postings(candidates).groupBy("key")
    posting_lists = posting_lists.agg(
        count("*").alias("length"),
        _most_central_value("component").alias("main"),
        is_unresolved.alias("open"),
    )
    return posting_lists.filter("open").drop("open")


def _most_central_value(column: str) -> Column:
    """Return ``column`` for the document with the most shared keys, which is the most likely to match the others."""
    return F.max(struct(size("prefix").alias("shared"), column))[column]


def _block_id(part: Column) -> Column:
    return xxhash64("area", part)
