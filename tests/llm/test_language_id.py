"""Tests for language identification, using list-based reference profiles and held-out documents."""

import random
import unicodedata
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tapewright.llm import language_id
from tapewright.llm.language_id import (
    count_ngrams,
    identify_languages,
    filter_identified_languages,
    fit_language_profiles,
)
from tapewright.llm.queries import predicted_languages
from tests.building import collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    make_documents,
    read_sample_documents,
    words,
)

SCHEMA = "lang string, text string"


def reference_profile(text: str, size: int) -> list[str]:
    normalized = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    padded = [f" {word} " for word in normalized.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def test_scores_match_reference_out_of_place_distance(spark, frame):
    corpus = {
        "one": " ".join(words(1, 400, "aeistnr")),
        "two": "-".join(words(2, 400, "AEIOUKLé")),
    }
    corpus["twin"] = corpus["two"]
    profiles = fit_language_profiles(
        frame(SCHEMA, [*corpus.items(), (None, "zzz"), ("none", None), ("none", "12")]),
        120,
        40,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(seed, seed, "aeistnrouklé")) for seed in range(1, 40)),
        long_text(3, 80_000),
    ]
    docs = make_documents(spark, texts).withColumns(
        {"score": lit("replaced"), "whole": lit("kept")}
    )

    ranks = {
        lang: {ngram: rank for rank, ngram in enumerate(reference_profile(text, 120))}
        for lang, text in corpus.items()
    }
    for text, predicted, score in collect_tuples(
        identify_languages(docs, profiles), "text", "lang_pred", "score"
    ):
        if not any(map(str.isalpha, text or "")):
            assert (predicted, score) == ("und", 0)
            continue
        doc_profile = reference_profile(text, 40)
        distance, nearest = min(
            (
                sum(
                    abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 120
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_ranks in ranks.items()
        )
        assert (predicted, score) == (
            nearest,
            pytest.approx(1 - distance / (120 * len(doc_profile))),
        )


def test_chunking_does_not_change_ngram_counts(monkeypatch):
    text = long_text(4, 300)
    expected = [part.tolist() for part in count_ngrams(text)]
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert [part.tolist() for part in count_ngrams(text)] == expected


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_documents(medium_dir)}
    rows = collect_tuples(predicted_languages(spark, medium_dir))
    assert len(rows) == len(labels)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in rows
        if held_out
    ]
    assert sum(correct) / len(correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, frame, tmp_path):
    rows = [
        (doc_id, "held" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "seen", "abc")
        for doc_id in range(20)
    ]
    frame(f"doc_id long, {SCHEMA}", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert set(
        collect_tuples(predicted_languages(spark, str(tmp_path)), "lang_pred")
    ) == {("seen",)}


def test_filter_drops_unknown_languages_and_texts_without_letters(spark, frame):
    docs = make_documents(
        spark, ["Sit.", "совсем другой язык", "Zwyczajny polski tekst", "1234 !!", None]
    )
    profiles = fit_language_profiles(
        frame(SCHEMA, [("one", " ".join(words(1, 400, "aeistnr")))])
    )
    assert collect_tuples(filter_identified_languages(docs, profiles)) == [(0, "Sit.")]
    empty_profiles = fit_language_profiles(frame(SCHEMA, []))
    assert filter_identified_languages(docs, empty_profiles).count() == 5
    assert set(
        collect_tuples(identify_languages(docs, empty_profiles), "lang_pred", "score")
    ) == {("und", 0)}


def test_filter_keeps_language_with_large_character_set_despite_low_scores(
    spark, frame
):
    rng = random.Random(5)
    characters = [chr(0x4E00 + i) for i in range(3_000)]
    texts = [
        "".join(rng.choices(characters, [1 / rank for rank in range(1, 3_001)], k=300))
        for _ in range(200)
    ]
    profiles = fit_language_profiles(
        frame(SCHEMA, [("large", text) for text in texts[9:]])
    )
    docs = make_documents(spark, texts[:9])
    assert max(collect_tuples(identify_languages(docs, profiles), "score")) < (
        language_id.MIN_FIT,
    )
    assert filter_identified_languages(docs, profiles).count() == 9


def test_rejects_too_many_distinct_labels(frame, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(
            frame(SCHEMA, [(label, "some text") for label in "abc"]), language_ranks=5
        )
