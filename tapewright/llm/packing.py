"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tapewright.llm.configurations import PackingPlan, plan_sequences
from tapewright.llm.frames import size_aware_join
from tapewright.llm.token_ids import ID_TYPE, token_ids
from tapewright.sources.scratch import materialize

CAPACITY = 2048
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one chunk containing only ``end_id``. Each row is
    treated as a separate document, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    bytes_per_id = ID_TYPE.itemsize
    ids = concat(
        token_ids("text", tokenizer_path), lit(np.array(end_id, ID_TYPE).tobytes())
    )
    last_index = (F.length("ids") / bytes_per_id).cast("long") - 1
    chunk_starts = posexplode(sequence(lit(0), last_index, lit(capacity))).alias(
        "piece", "start"
    )
    chunks = docs.select("doc_id", ids.alias("ids")).select(
        "doc_id", chunk_starts, "ids"
    )
    length = least(last_index + 1 - col("start"), lit(capacity))
    chunk_tokens = substring(
        "ids", (bytes_per_id * col("start") + 1).cast("int"), bytes_per_id * capacity
    )
    return chunks.select(
        "doc_id", "piece", "start", length.alias("length"), chunk_tokens.alias("ids")
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``. Sequences have no gaps.

    Only the length histogram is collected to the driver, where the packing plan maps the ranks of each length to
    sequences. Chunks of equal length are interchangeable, so row order may affect their assignments but never the
    number of sequences. Rows whose length is null, below 1 or above ``capacity`` cannot be packed and get nulls.
    Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
    )
    unassigned_chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = materialize(
        unassigned_chunks.select(
            length.alias("length"),
            monotonically_increasing_id().alias("id"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(indexed_chunks.groupBy("length").count().collect())
    plan = plan_sequences(
        {length: count for length, count in histogram.items() if length}, capacity
    )

    ranked_chunks = _rank_within_length(indexed_chunks, histogram)
    rank_ranges = _build_rank_ranges(chunks.sparkSession, plan, histogram.get(0, 0))
    packed_chunks = size_aware_join(ranked_chunks, rank_ranges, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return packed_chunks.select(
        "row.*",
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk ``offsets`` for the attention mask."""
    chunks = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(chunks.ids, lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = packed_chunks.filter(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return sequences.agg(ids.alias("ids"), chunks.offset.alias("offsets"))


def _rank_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the rows of each length from 0 by numbering within salted buckets and adding the preceding bucket sizes.

    A length with n rows gets sqrt(n) buckets, so both windows have partitions of only about sqrt(n) rows.
    """
    bucket_counts = [
        math.isqrt(histogram.get(length, 1))
        for length in range(max(histogram, default=0) + 1)
    ]
    salt = pmod(
        xxhash64("id"), from_json(lit(str(bucket_counts)), "array<int>")[col("length")]
    )
    salted_chunks = chunks.withColumn("salt", salt)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets = (
        salted_chunks.groupBy("length", "salt")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    numbered_chunks = salted_chunks.withColumn(
        "place", row_number().over(Window.partitionBy("length", "salt").orderBy("id"))
    )
    rank = col("before") + col("place") - 1
    return numbered_chunks.join(bucket_offsets, ["length", "salt"]).select(
        "length", rank.alias("rank"), "row"
    )


def _build_rank_ranges(
    spark: SparkSession, plan: PackingPlan, n_invalid: int
) -> DataFrame:
    """Return the range of ranks assigned to each chunk length in each packing configuration."""
    rank_ranges = [(0, 0, n_invalid, None, None, 1)]
    next_rank = Counter()
    sequence_id = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, count in Counter(configuration).items():
            rank_ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * n_sequences,
                    sequence_id,
                    offset,
                    count,
                )
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    return spark.createDataFrame(
        pa.table(
            [pa.array(column, pa.int64()) for column in zip(*rank_ranges)], _RUN_COLUMNS
        )
    )
