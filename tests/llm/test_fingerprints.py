"""Test locally consistent parsing against a sequential reference parser, and test fingerprint similarity."""

from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tapewright.llm.arrays import mix64, generate_odd_multipliers
from tapewright.llm.fingerprints import (
    fingerprint_documents,
    estimate_similarity,
    extract_phrases,
)
from tapewright.llm.phrase_parsing import parse
from tests.building import collect_dict, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    make_documents,
    get_executed_plan,
    random_texts,
)


def first_phrase_ends(text: str) -> list[int]:
    runs = np.array(
        [(ord(character), len(list(run))) for character, run in groupby(text)],
        np.uint64,
    )
    labels = mix64(
        runs[:, 0] + runs[:, 1] * generate_odd_multipliers(1, seed=4)
    ).tolist()
    for _ in range(4):
        bits = [0] + [
            next(bit for bit in range(64) if (previous ^ current) >> bit & 1)
            for previous, current in pairwise(labels)
        ]
        labels = [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]
    assert max(labels) < 6
    run_ends = list(accumulate(runs[:, 1].tolist()))
    peaks = [
        i
        for i in range(1, len(labels) - 1)
        if labels[i - 1] < labels[i] > labels[i + 1]
    ]
    return [run_ends[peak - 1] for peak in peaks] + [len(text)]


def test_batch_parsing_matches_per_text_reference_boundaries():
    texts = [
        text for text in (*EDGE_CASE_TEXTS, *random_texts(1, "abc ", 200, 60)) if text
    ]
    levels = list(parse(texts))
    lengths_by_text = np.split(levels[0].lengths, np.cumsum(levels[0].counts)[:-1])
    assert [np.cumsum(lengths).tolist() for lengths in lengths_by_text] == list(
        map(first_phrase_ends, texts)
    )
    assert all(
        level.lengths.sum() == sum(len(texts[i]) for i in level.texts)
        for level in levels
    )


def test_interior_phrases_are_shift_invariant(spark):
    passage = long_text(2, 1_500)
    prefixes = ["", "x", "é🙂", long_text(3, 77), "a" * 1_001]
    texts = [
        prefix + passage + long_text(len(prefix), len(prefix)) for prefix in prefixes
    ]
    phrases_by_doc = collect_dict(
        make_documents(spark, texts), "doc_id", extract_phrases("text", least_length=1)
    )
    for doc_id, prefix in enumerate(prefixes):
        aligned = {
            (phrase["start"] - len(prefix), phrase["end"] - len(prefix), phrase["name"])
            for phrase in phrases_by_doc[doc_id]
        }
        for level in range(1, 6):
            baseline = [
                (phrase["start"], phrase["end"], phrase["name"])
                for phrase in phrases_by_doc[0]
                if phrase["level"] == level
            ]
            assert len(baseline) > 20 and set(baseline[6:-3]) <= aligned


def test_only_equal_texts_have_equal_fingerprints(spark):
    large_text = long_text(4, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(5, "ab", 300, 9),
        large_text,
        large_text[:-1] + "?",
        *reversed(EDGE_CASE_TEXTS),
    ]
    fingerprinted_df = fingerprint_documents(
        make_documents(spark, texts).withColumn("fingerprint", lit("replaced"))
    )
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in collect_tuples(fingerprinted_df, "text", "fingerprint")
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[""] == "0000000000000000:"
    assert "Exchange" not in get_executed_plan(fingerprinted_df)


def test_estimate_similarity_approximates_text_overlap(frame):
    text_a, text_b, text_c, text_d, text_e = (
        long_text(seed, 400) + " " for seed in range(6, 11)
    )
    cases = [
        (text_a + text_b, text_a + text_b, 1),
        (text_a + text_b + text_c + text_d, text_d + text_c + text_b + text_a, 0.9),
        (text_a + text_b + text_c + text_d, text_a + text_b + text_c + text_e, 0.6),
        (text_a + text_b, "a shift " + text_b + text_c, 0.33),
        (text_a, text_b, 0),
        ("a", "a", 1),
        ("a", "b", 0),
        ("", None, 1),
        ("", text_a, 0),
    ]
    pairs_df = frame("text string, other string, expected double", cases)
    fingerprinted_df = fingerprint_documents(
        fingerprint_documents(pairs_df), "other", into="other"
    )
    for expected, actual in collect_tuples(
        fingerprinted_df, "expected", estimate_similarity("fingerprint", "other")
    ):
        assert actual == pytest.approx(expected, abs=0 if expected in (0, 1) else 0.13)
    assert set(
        collect_tuples(
            fingerprinted_df,
            estimate_similarity("fingerprint", lit(None).cast("string")),
        )
    ) == {(None,)}
