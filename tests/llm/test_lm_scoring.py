"""Tests for cross-entropy difference scoring, compared with dictionary-based n-gram models."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import avg, col, lit

from tapewright.llm.lm_scoring import score_cross_entropy_difference
from tapewright.llm.queries import WORD_TOKENIZER, quality_scores, read_table
from tests.building import collect_dict, collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, long_text, make_documents, random_texts


class ReferenceModel:
    def __init__(self, documents: list[list[int]], order: int, vocab_size: int):
        self.order = order
        self.vocabulary_size = vocab_size
        self.after = defaultdict(Counter)
        for ids in documents:
            for context, token in self.events(ids):
                for start in range(order):
                    self.after[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def events(self, ids: list[int]) -> list[tuple[tuple, int]]:
        padded = (None,) * (self.order - 1) + tuple(ids)
        return [(padded[i : i + self.order - 1], token) for i, token in enumerate(ids)]

    def probability(self, context: tuple, token: int) -> float:
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / self.vocabulary_size
        )
        if context not in self.totals:
            return lower_order_prob
        counts = self.after[context]
        return (
            max(counts[token] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob
        ) / self.totals[context]

    def loss(self, ids: list[int]) -> float | None:
        return (
            mean(-math.log2(self.probability(*event)) for event in self.events(ids))
            if ids
            else None
        )


@pytest.mark.parametrize(("order", "block_tokens"), [(1, 10**6), (2, 10**6), (3, 300)])
def test_losses_match_reference_models(spark, tokenizer, tokenize, order, block_tokens):
    target = random_texts(
        1, ["the ", "cat ", "sat ", "down. ", "only here "], 30, 25
    ) + [None, ""]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts(2, ["the ", "cat ", "buy ", "now! ", "sat "], 60, 30),
    ]
    texts.append(long_text(3, 70_000 if order == 2 else 500))
    docs = (
        make_documents(spark, texts)
        .withColumns({"block": lit("own"), "score": lit("own")})
        .coalesce(2)
    )
    scored = score_cross_entropy_difference(
        docs,
        make_documents(spark, target),
        WORD_TOKENIZER,
        order,
        block_tokens=block_tokens,
    )

    tokenized_docs = tokenize(texts)
    models = [
        ReferenceModel(corpus, order, tokenizer.get_vocab_size())
        for corpus in (tokenize(target), tokenized_docs)
    ]
    for row, (doc_id, ids) in zip(
        sorted(collect_tuples(scored)), enumerate(tokenized_docs), strict=True
    ):
        losses = [model.loss(ids) for model in models]
        assert row == pytest.approx(
            (doc_id, len(ids), *losses, losses[0] - losses[1] if ids else None),
            abs=1e-5,
        )


def test_empty_target_scores_every_row_with_uniform_model(spark, frame, tokenizer):
    docs = frame("doc_id long, text string", [(None, "a b"), (7, "a b"), (7, "a b")])
    scored = score_cross_entropy_difference(
        docs, make_documents(spark, []), WORD_TOKENIZER
    )
    rows = collect_tuples(scored, "doc_id", "target_loss")
    assert Counter(doc_id for doc_id, _ in rows) == {None: 1, 7: 2}
    assert [loss for _, loss in rows] == pytest.approx(
        [math.log2(tokenizer.get_vocab_size())] * 3
    )


def test_high_quality_documents_have_lower_mean_score(spark, medium_dir):
    scored = quality_scores(spark, medium_dir)
    labelled = scored.join(read_table(spark, medium_dir, "labels"), "doc_id")
    means = collect_dict(
        labelled.groupBy("quality").agg(avg("score").alias("mean")), "quality", "mean"
    )
    assert means[1] < 0 < means[0]
    assert scored.count() == read_table(spark, medium_dir, "documents").count()


def test_quality_ranking_auc_on_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 1
    target = docs.join(
        labels.filter(~is_held_out & (col("quality") == 1)), "doc_id", "left_semi"
    )
    scored = score_cross_entropy_difference(docs, target, WORD_TOKENIZER).join(
        labels.filter(is_held_out), "doc_id"
    )
    rows = collect_tuples(scored, "quality", "score")
    good_scores, bad_scores = (
        [score for quality, score in rows if quality == label] for label in (1, 0)
    )
    assert (
        mean(
            good_score < bad_score
            for good_score in good_scores
            for bad_score in bad_scores
        )
        > 0.8
    )
