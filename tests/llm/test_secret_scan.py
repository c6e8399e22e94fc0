"""Tests for secret scanning, compared with a pure-Python reference. All keys and passwords here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapewright.llm import secret_scan
from tapewright.llm.queries import secret_report
from tapewright.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    meets_entropy_threshold,
    redact_documents,
    find_secret_spans,
)
from tests.building import collect_dict, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    make_documents,
    get_executed_plan,
    random_texts,
    read_sample_documents,
)

RANDOM_KEY = "q8Zr4LmX2vT9bWc7Hs1NdK5yGf3J"
KEY_ALPHABETS = {
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower_base32": string.ascii_lowercase + "234567",
    "upper_base36": string.ascii_uppercase + string.digits,
    "lower_base36": string.ascii_lowercase + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url_base64": string.ascii_letters + string.digits + "-_",
}
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_text(spark, texts: list[str | None]) -> dict:
    rows = collect_tuples(find_secrets(make_documents(spark, texts)), "text", "secrets")
    return {text: [tuple(span.values()) for span in spans] for text, spans in rows}


def test_report_counts_and_hashes_pattern_matches(spark, medium_dir):
    report = secret_report(spark, medium_dir)
    rows = {doc_id: row for doc_id, *row in collect_tuples(report)}
    for doc in read_sample_documents(medium_dir):
        *counts, digest, spans = rows[doc["doc_id"]]
        expected = reference_pattern_spans(doc["text"])
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("entropy")
        ] == serialized
        assert bool(spans) == bool(expected)
    assert any("entropy_hex" in row[-1] for row in rows.values())
    assert "Python" not in get_executed_plan(report)


def test_pattern_spans_match_reference_for_edge_case_and_random_texts(spark):
    parts = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "B7B7B7B",
        "deadbeef",
        "0",
        "🙂",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghijklm",
        *random_texts(1, parts, 2_000, 40),
    ]
    actual = spans_by_text(spark, texts)
    assert {span[0] for spans in actual.values() for span in spans} >= {
        "assign",
        "access",
        "hex",
    }
    for text, spans in actual.items():
        assert [
            span for span in spans if not span[0].startswith("entropy")
        ] == reference_pattern_spans(text or "")


@pytest.mark.parametrize("stretch_windows", [5, secret_scan.STRETCH_WINDOWS])
def test_incremental_entropy_check_matches_brute_force(
    spark, monkeypatch, stretch_windows
):
    monkeypatch.setattr(secret_scan, "STRETCH_WINDOWS", stretch_windows)
    rng = random.Random(2)
    for char_class in CHARACTER_CLASSES:
        alphabet, width = char_class.alphabet, char_class.window
        texts = {
            "".join(
                rng.choices(
                    alphabet[: rng.randint(4, len(alphabet))],
                    k=rng.randint(width - 2, 70),
                )
            )
            for _ in range(400)
        }
        actual = collect_dict(
            make_documents(spark, texts),
            "text",
            meets_entropy_threshold(col("text"), char_class),
        )
        for text, meets_threshold in actual.items():
            windows = (
                Counter(text[start : start + width]).values()
                for start in range(len(text) - width + 1)
            )
            entropies = [
                -sum(count / width * math.log2(count / width) for count in counts)
                for counts in windows
            ]
            assert meets_threshold == (
                max(entropies, default=0) >= char_class.least_bits
            ), text
        assert set(actual.values()) == {True, False}


def test_sliding_window_detects_padded_key_and_allow_list_suppresses_false_positives(
    spark,
):
    padded = "a" * 300 + RANDOM_KEY + "a" * 300
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/v2/how-quickly-daft-jumping-zebras-vex",
        "q8Zr4LmX2vT9bWc7Hs1NEXAMPLEKEY",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    ]
    actual = spans_by_text(
        spark, [f"🙂 {padded}.", "3f2b8c1e-7a94-4d06-b5e8-92c7d1a0f463", *non_secrets]
    )
    assert actual.pop(f"🙂 {padded}.")[1] == ("entropy_base64", 2, 2 + len(padded))
    assert not any(actual.values())
    assert all(
        collect_dict(
            make_documents(spark, non_secrets),
            "text",
            find_secret_spans("text", allow_list=()),
        ).values()
    )


@pytest.mark.parametrize("alphabet", KEY_ALPHABETS.values(), ids=KEY_ALPHABETS)
def test_fully_redacts_random_keys_of_at_least_16_characters(spark, alphabet):
    # These keys are synthetic test data.
    rng = random.Random(3)
    lengths = (16, 20, 24, 32)
    keys_per_length = 500
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for _ in range(keys_per_length)
    ]
    redacted = collect_dict(
        redact_documents(make_documents(spark, [f"use {key} now" for key in keys])),
        "doc_id",
        "text",
    )
    missed_keys = [
        keys[doc_id] for doc_id, text in redacted.items() if text != "use [SECRET] now"
    ]
    # Keys with only lowercase or only uppercase letters are treated as words, so don't count them as misses.
    misses_by_length = Counter(
        len(key) for key in missed_keys if not re.fullmatch("[a-z]+|[A-Z]+", key)
    )
    assert all(
        misses_by_length[length] <= 0.02 * keys_per_length for length in lengths
    ), misses_by_length


def test_short_windows_do_not_flag_words_identifiers_or_numbers(spark):
    non_secrets = [
        "uncopyrightables",
        "UNCOPYRIGHTABLES",
        "parseHTTPResponse",
        "sha256WithRSAEncryption",
        "x86_64-linux-gnu",
        "VERIFY_X509_STRICT",
        "background2image",
        "6.491554426243495E-4",
        "2026-02-18T14-30-59Z",
        "20260218T143059Z",
    ]
    assert spans_by_text(spark, non_secrets) == {text: [] for text in non_secrets}


def test_redaction_merges_overlapping_spans_and_preserves_other_data(frame):
    cases = [
        (f'é🙂 token = "{RANDOM_KEY}"\ufeff end', 'é🙂 [SECRET]"\ufeff end'),
        (f"{'5eed' * 4}\ufeff{RANDOM_KEY}", "[SECRET]\ufeff[SECRET]"),
        ("secret: 0000aaaa0000aaaa.x.1111bbbb1111bbbb and", "[SECRET] and"),
    ]
    rows = [(text, -1, "own") for text in (*dict(cases), *EDGE_CASE_TEXTS)]
    redacted = redact_documents(
        frame("text string, n_chars long, secrets string", rows), length="n_chars"
    )
    assert (
        collect_tuples(redacted)
        == [(text, len(text), "own") for _, text in cases] + rows[len(cases) :]
    )


def test_detects_and_redacts_many_secrets_in_long_text(spark):
    lines = [f"{long_text(i % 5, 30)} é AKIA{i:016d}" for i in range(300)] * 20
    docs = make_documents(spark, ["\n".join(lines), "word-" * 100_000])
    result_df = find_secrets(docs)
    assert "Exchange" not in get_executed_plan(result_df)
    spans = collect_dict(
        result_df,
        "doc_id",
        F.filter("secrets", lambda span: ~span.kind.startswith("entropy")),
    )
    assert [tuple(span.values()) for span in spans[0]] == reference_pattern_spans(
        "\n".join(lines)
    )
    assert spans[1] == []
    assert collect_dict(redact_documents(docs), "doc_id", "text")[0] == re.sub(
        r"AKIA\d+", "[SECRET]", "\n".join(lines)
    )
