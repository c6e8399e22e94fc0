"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same vocabulary, order and smoothing are trained, one on target text and one on the
full corpus. Both use a tokenizer's vocabulary, so there are no out-of-vocabulary words and no pruning is needed.

Both models are stored in one table that is never collected or broadcast. As in Brants et al. (2007), lookups are
batched by blocks of documents: a block requests each distinct n-gram once and receives only those rows. This
limits skew, as even a very frequent n-gram contributes just one row per block to each shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log2,
    try_divide,
    zeroifnull,
)

from tapewright.llm.frames import sanitize_utf8
from tapewright.llm.tasks import (
    to_binary_array,
    prepare_session,
    read_vocabulary,
    slices,
    get_text_buffers,
    slice_texts,
)
from tapewright.llm.token_ids import encoder_of
from tapewright.operators.joins import lookup
from tapewright.sources.scratch import interim_tables, materialize

# Approximate number of tokens per block, which bounds memory use per task.
BLOCK_TOKENS = 12_000_000
MODELS = ("target", "background")

# Fixed per-document overhead, so that empty documents also count towards the block size.
_ROW_OVERHEAD_TOKENS = 16
_SLICE_BYTES = 2**21
_COUNT_SCHEMA = "block long, ngram long, count long"


@dataclass(frozen=True)
class _NgramEncoder:
    """Packs an n-gram into an integer with one digit per token id. Digit ``base - 1`` is start-of-text padding."""

    base: int
    order: int

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.base)

    def of(self, packed_ids: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram ending at each token, and the document offsets, for each slice of documents."""
        for doc_slice in slices(pc.binary_length(packed_ids).to_numpy(), _SLICE_BYTES):
            data, offsets = get_text_buffers(packed_ids[doc_slice])
            token_ids = data.view(self.id_type).astype(np.int64)
            offsets = offsets // self.id_type.itemsize
            ngrams = token_ids.copy()
            for lag in range(1, self.order):
                token_ids = np.roll(token_ids, 1)
                token_ids[offsets[offsets < len(token_ids)]] = self.base - 1
                ngrams += token_ids * self.base**lag
            yield ngrams, offsets


def score_cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    tokenizer_path: str,
    order: int = 2,
    discount: float = 0.75,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Score each row of ``docs`` by the cross-entropy difference between models trained on ``target`` and ``docs``.

    Both inputs need a ``text`` column. Returns ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss``
    (in bits per token), and ``score`` (``target_loss - background_loss``). Lower scores mean greater similarity to
    the target. Both models use interpolated absolute discounting with a uniform base distribution.

    Null text is treated as empty, and text with no tokens has null losses. Every row is counted and scored
    separately, including duplicates and rows with a null id. A target with no tokens gives the uniform model.
    Other columns are ignored.
    """
    tokenizer_file = read_vocabulary(tokenizer_path)
    ngrams = _NgramEncoder(encoder_of(tokenizer_file).vocabulary_size + 1, order)
    if order < 1 or ngrams.base**order >= 2**63 or not 0 < discount <= 1:
        raise ValueError(
            "An n-gram must fit in 63 bits, and the discount must be above 0 and at most 1"
        )
    prepare_session()
    encode = partial(_encode_in_blocks, tokenizer_file, ngrams, block_tokens)
    count = partial(_count_blocks, ngrams)
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    target_texts = target.select(
        lit(None).cast("long").alias("doc_id"), sanitize_utf8("text").alias("text")
    )
    # Fuse encoding and counting. Separate steps would start two Python workers per task, each with a word cache.
    target_counts = target_texts.mapInArrow(
        lambda batches: count(encode(batches)), _COUNT_SCHEMA
    )

    with interim_tables(docs.sparkSession) as store_interim:
        blocks = store_interim(
            texts.mapInArrow(encode, "doc_id long, block long, ids binary")
        )
        block_counts = store_interim(blocks.mapInArrow(count, _COUNT_SCHEMA))
        combined_counts = target_counts.withColumnRenamed(
            "count", "target"
        ).unionByName(
            block_counts.withColumnRenamed("count", "background"),
            allowMissingColumns=True,
        )
        counts = store_interim(_sum_counts(combined_counts, col("ngram")))
        losses = _compute_ngram_probabilities(
            counts, ngrams.base, order, discount
        ).select(
            "ngram", *((-log2(model)).cast("float").alias(model) for model in MODELS)
        )
        block_losses = lookup(block_counts.drop("count"), losses, "ngram", "inner")
        schema = (
            "doc_id long, n_tokens long, target_loss double, background_loss double"
        )
        scored = (
            blocks.groupBy("block")
            .cogroup(block_losses.groupBy("block"))
            .applyInArrow(_make_block_scorer(ngrams), schema)
        )
        return materialize(
            scored.withColumn("score", col("target_loss") - col("background_loss"))
        )


def _sum_counts(counts: DataFrame, ngram: Column) -> DataFrame:
    return counts.groupBy(ngram.alias("ngram")).agg(
        *(zeroifnull(F.sum(model)).alias(model) for model in MODELS)
    )


def _compute_ngram_probabilities(
    counts: DataFrame, base: int, order: int, discount: float
) -> DataFrame:
    """Compute each model's conditional probability of an n-gram's last token given its context.

    Each context and each lower-order n-gram matches at most one row per token, so neither join has a hot key.
    """
    df = counts.withColumn("context", expr(f"ngram DIV {base}"))
    context_stats = df.groupBy("context").agg(
        *(F.sum(model).alias(f"{model}_total") for model in MODELS),
        *(count_if(col(model) > 0).alias(f"{model}_kinds") for model in MODELS),
    )
    df = df.join(context_stats, "context")
    if order == 1:
        df = df.withColumns(
            {f"{model}_shorter": lit(1 / (base - 1)) for model in MODELS}
        )
    else:
        suffix = col("ngram") % base ** (order - 1)
        lower_order = _compute_ngram_probabilities(
            _sum_counts(counts, suffix), base, order - 1, discount
        )
        lower_order = lower_order.toDF(
            "suffix", *(f"{model}_shorter" for model in MODELS)
        )
        df = lookup(df.withColumn("suffix", suffix), lower_order, "suffix", "inner")

    def compute_probability(model: str) -> Column:
        total, n_distinct, lower_order_prob = (
            col(f"{model}_{stat}") for stat in ("total", "kinds", "shorter")
        )
        smoothed_count = (
            greatest(col(model) - discount, lit(0.0))
            + discount * n_distinct * lower_order_prob
        )
        return coalesce(try_divide(smoothed_count, total), lower_order_prob).alias(
            model
        )

    return df.select("ngram", *map(compute_probability, MODELS))


def _encode_in_blocks(
    tokenizer_file: bytes,
    ngrams: _NgramEncoder,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_block = TaskContext.get().partitionId() << 32
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in slice_texts(batch["text"]):
            ids, offsets = encoder_of(tokenizer_file).encode(texts)
            partition_offsets = (
                token_offset + offsets + _ROW_OVERHEAD_TOKENS * np.arange(len(offsets))
            )
            blocks = first_block + partition_offsets[:-1] // block_tokens
            packed = to_binary_array(ids.astype(ngrams.id_type), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "block": blocks,
                    "ids": packed,
                }
            )
            row_offset = row_offset + len(texts)
            token_offset = partition_offsets[-1]


def _count_blocks(
    ngrams: _NgramEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per run of rows from one block. A block split across tasks only causes duplicate lookups."""

    def iter_partial_counts() -> Iterator[tuple[int, pa.Table]]:
        for batch in batches:
            for block in batch["block"].unique():
                for ngram_ids, _ in ngrams.of(
                    batch["ids"].filter(pc.equal(batch["block"], block))
                ):
                    yield block.as_py(), pa.table(
                        np.unique(ngram_ids, return_counts=True), ["ngram", "count"]
                    )

    for block, tables in groupby(iter_partial_counts(), key=itemgetter(0)):
        counts = pa.concat_tables(table for _, table in tables)
        counts = (
            counts.group_by("ngram", use_threads=False)
            .aggregate([("count", "sum")])
            .sort_by("ngram")
        )
        columns = {
            "block": np.full(len(counts), block),
            "ngram": counts["ngram"],
            "count": counts["count_sum"],
        }
        yield from pa.table(columns).to_batches()


def _make_block_scorer(
    ngrams: _NgramEncoder,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score_block(docs: pa.Table, block_losses: pa.Table) -> pa.Table:
        unique_ids, first_rows = np.unique(
            block_losses["ngram"].to_numpy(), return_index=True
        )
        index = pd.Index(unique_ids)
        losses = {model: block_losses[model].to_numpy()[first_rows] for model in MODELS}
        results = []
        for ngram_ids, offsets in ngrams.of(docs["ids"].combine_chunks()):
            loss_indices = index.get_indexer(ngram_ids)
            n_tokens = np.diff(offsets)
            doc_indices = np.repeat(np.arange(len(n_tokens)), n_tokens)
            columns = {"n_tokens": n_tokens}
            for model in MODELS:
                totals = np.bincount(
                    doc_indices, losses[model][loss_indices], len(n_tokens)
                )
                columns[f"{model}_loss"] = pa.array(
                    totals / np.maximum(n_tokens, 1), mask=n_tokens == 0
                )
            results.append(pa.table(columns))
        return pa.concat_tables(results).add_column(0, "doc_id", docs["doc_id"])

    return score_block
