"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A text's profile ranks its most frequent n-grams of one to three characters. Letters are lowercased, and each run
of other characters is collapsed to a single space. The predicted language is the one whose profile has the
smallest out-of-place distance to the text's profile.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from tapewright.llm.arrays import to_code_points, concat_ranges
from tapewright.llm.frames import sanitize_utf8, with_struct_fields
from tapewright.llm.tasks import map_texts, prepare_session, slice_texts
from tapewright.operators.rows import top_per_key
from tapewright.sources.scratch import cached

UNDETERMINED_LANGUAGE = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Profiles are serialised with the tasks. Cap their size in case the label column does not contain languages.
MOST_LANGUAGES = 1000
# Texts score close to their language's coverage, the fraction of its n-gram occurrences included in its profile.
# Coverage is much lower for scripts with thousands of characters, so the rejection threshold is relative to it.
MIN_FIT = 0.6

_SPACE = ord(" ")
_CHARACTER_BITS = 21
_CHARACTERS_AT_ONCE = 2**19
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, fit: double>"


class LanguageProfiles:
    """Per-language n-gram ranks, built from a table of ``lang``, ``ngram``, ``rank`` and ``share``."""

    def __init__(
        self,
        ranks: pa.Table,
        language_ranks: int = LANGUAGE_PROFILE_SIZE,
        document_ranks: int = DOCUMENT_PROFILE_SIZE,
    ):
        self.languages = sorted(ranks["lang"].unique().to_pylist())
        ranks = ranks.sort_by("ngram")
        self._ngrams = ranks["ngram"].to_numpy()
        self._ranks = ranks["rank"].to_numpy()
        self._owners = pc.index_in(
            ranks["lang"], pa.array(self.languages, ranks["lang"].type)
        ).to_numpy()
        self._coverage = np.bincount(self._owners, ranks["share"].to_numpy())
        self._penalty = max(language_ranks, document_ranks)
        self._document_ranks = document_ranks

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``fit`` (the score divided by that language's coverage)."""
        return map_texts(text, self._predict_all, _PREDICTION_TYPE)

    def _predict_all(self, texts: pa.Array) -> pa.Array:
        columns = zip(*map(self._nearest, texts.to_pylist()))
        return pa.StructArray.from_arrays(list(columns), ["lang_pred", "score", "fit"])

    def _nearest(self, text: str) -> tuple[str, float, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0, 0.0
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_ranks]]
        starts, ends = (
            np.searchsorted(self._ngrams, profile, side) for side in ("left", "right")
        )
        matches = concat_ranges(starts, ends - starts)
        doc_ranks = np.repeat(np.arange(len(profile)), ends - starts)
        # An n-gram missing from a language's profile costs the full penalty. A match costs its rank difference.
        similarity = self._penalty - np.abs(self._ranks[matches] - doc_ranks)
        similarity = np.bincount(self._owners[matches], similarity, len(self.languages))
        best_idx = similarity.argmax()
        score = similarity.max() / (self._penalty * len(profile))
        return self.languages[best_idx], score, score / self._coverage[best_idx]


def fit_language_profiles(
    labelled: DataFrame,
    language_ranks: int = LANGUAGE_PROFILE_SIZE,
    document_ranks: int = DOCUMENT_PROFILE_SIZE,
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from its ``text``. Rows where either column is null are ignored.

    Counts are pre-aggregated within each task, so a dominant language does not skew the shuffle.
    Frequency ties are broken by n-gram length, shortest first, and then by code points.
    """
    prepare_session()
    df = labelled.select(
        col("lang").cast("string"), sanitize_utf8("text").alias("text")
    ).dropna(subset="lang")
    partial_counts = df.mapInArrow(
        _count_by_language, "lang string, ngram long, count long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    max_rows = MOST_LANGUAGES * language_ranks
    with cached(counts):
        top_ngrams = top_per_key(
            counts, ["lang"], [desc("count"), asc("ngram")], language_ranks
        )
        with_totals = top_ngrams.join(
            counts.groupBy("lang").agg(F.sum("count").alias("total")), "lang"
        )
        frequencies = with_totals.selectExpr(
            "lang", "ngram", "place - 1 AS rank", "count / total AS share"
        )
        ranks = frequencies.limit(max_rows + 1).toArrow()
    if len(ranks) > max_rows:
        raise ValueError(f"The labels name more than {MOST_LANGUAGES} languages")
    return LanguageProfiles(ranks, language_ranks, document_ranks)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, defined as 1 - distance / maximum possible distance.

    Ties go to the language that sorts first. The result is ``und`` with a score of 0 if the text is null or has
    no letters, or if there are no profiles. Preserves all rows, requires no shuffle, and overwrites existing
    columns with either name.
    """
    return with_struct_fields(docs, profiles.predict(text), "lang_pred", "score")


def filter_identified_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Filter to rows whose fit to the predicted language exceeds ``min_fit``. Keep all if there are no profiles."""
    return (
        docs.filter(profiles.predict(text).fit > min_fit)
        if profiles.languages
        else docs
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams, each with its code points packed into an integer, and their counts."""
    characters = _build_normalization_table()[to_code_points(f" {text} ")]
    is_letter = characters != _SPACE
    characters = characters[np.append(True, is_letter[1:] | is_letter[:-1])]
    partial_counts = [
        np.unique(
            _ngrams(characters[start : start + _CHARACTERS_AT_ONCE + 2]),
            return_counts=True,
        )
        for start in range(0, len(characters), _CHARACTERS_AT_ONCE)
    ]
    return _merge_counts(partial_counts)


def _ngrams(characters: np.ndarray) -> np.ndarray:
    """Return the n-grams that start in one chunk, excluding lone spaces and n-grams that span two words."""
    unigrams = characters.astype(np.int64)
    bigrams = unigrams[:-1] << _CHARACTER_BITS | unigrams[1:]
    trigrams = (bigrams[:-1] << _CHARACTER_BITS | unigrams[2:])[
        unigrams[1:-1] != _SPACE
    ]
    unigrams = unigrams[:_CHARACTERS_AT_ONCE]
    return np.concatenate(
        (unigrams[unigrams != _SPACE], bigrams[:_CHARACTERS_AT_ONCE], trigrams)
    )


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    ngrams, counts = map(np.concatenate, zip(*parts))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


@cache
def _build_normalization_table() -> np.ndarray:
    """Map letters to lowercase and the rest to spaces. Marks count as letters, as many scripts use them for vowels."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = [
        char
        for char in map(chr, range(len(table)))
        if unicodedata.category(char)[0] in "LM"
    ]
    table[to_code_points("".join(letters))] = to_code_points(
        "".join(letter.lower()[0] for letter in letters)
    )
    return table


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _merge_counts(
                [
                    count_ngrams(" ".join(chunk.to_pylist()))
                    for chunk in slice_texts(texts)
                ]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "count": counts,
                }
            )
