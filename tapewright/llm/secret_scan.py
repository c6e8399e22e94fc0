"""Detect and redact credentials using known patterns and sliding-window entropy.

Everything is implemented as column expressions, so a scan runs no Python on the executors and needs no shuffle.
"""

import codecs
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_add,
    when,
    zeroifnull,
    zip_with,
)

from tapewright.llm.frames import null_to_empty, get_unique_column_name


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format: matches of ``pattern`` whose ``group`` has at least ``least_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy detector. A run of ``alphabet`` characters is a secret if any ``window`` reaches ``least_bits``.

    ``lookalikes`` are false-positive patterns that exclude a run from this class only.
    """

    kind: str
    alphabet: str
    window: int
    least_bits: float
    lookalikes: tuple[str, ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_CONSONANT_PATTERN = r"(?>ck|ng|[cpst]h|[b-df-hj-np-tv-xz])"
_CAMEL_CASE_PATTERN = (
    r"(?:[A-Z]?[a-z]{3,}+|(?=.?[aeiouyAEIOU])[A-Za-z][a-z]{1,2}+|[A-Z]{2,}(?![a-z]))*+"
)
# Strings that entropy over a short window cannot distinguish from a key.
SHORT_FALSE_POSITIVE_PATTERNS = (
    # Identifiers: they contain a word, never four consecutive consonant sounds, and at most one number per segment.
    r"^(?=.*(?:[A-Za-z][a-z]{4}|(?<![A-Za-z0-9])(?:[A-Z]{4,}+|[a-z]{4})(?![A-Za-z0-9])))"
    rf"(?!.*{_CONSONANT_PATTERN}{{4}})"
    rf"(?:[-_/+]*+(?:[a-z]?{_CAMEL_CASE_PATTERN}|[A-Za-z]{{1,3}})[0-9]*+{_CAMEL_CASE_PATTERN}[a-z]?(?![A-Za-z0-9]))++$",
    # The digits of a number in scientific notation.
    r"^[-+]?[0-9_]++[eE](?:[-+][0-9]{1,3})?$",
    # An ISO 8601 timestamp.
    r"^[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[-+0-9]++Z?$",
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, least_bits=3.2),
    CharacterClass("entropy_base64", _BASE64_ALPHABET, window=24, least_bits=3.9),
    # Over 99.9% of random windows reach these thresholds, for alphabets of 16, 32 (including base32) and 64 symbols.
    CharacterClass(
        "entropy_short_hex", string.hexdigits, 16, 2.4, SHORT_FALSE_POSITIVE_PATTERNS
    ),
    CharacterClass(
        "entropy_upper_alphanumeric",
        string.ascii_uppercase + string.digits,
        16,
        2.8,
        SHORT_FALSE_POSITIVE_PATTERNS,
    ),
    CharacterClass(
        "entropy_lower_alphanumeric",
        string.ascii_lowercase + string.digits,
        16,
        2.8,
        SHORT_FALSE_POSITIVE_PATTERNS,
    ),
    CharacterClass(
        "entropy_short_base64", _BASE64_ALPHABET, 16, 3.1, SHORT_FALSE_POSITIVE_PATTERNS
    ),
)
# Strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    # Words and numbers, alone or joined into identifiers and paths.
    r"^(?:[-_/+]++|(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[0-9]++|[a-z][0-9]?)(?![A-Za-z0-9]))++$",
    # A UUID.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|xxxxxxxx|abcdefghij|0123456789",
)
REDACTION_MARKER = "[SECRET]"
# Long candidates are scanned in chunks of this many windows to bound memory usage.
STRETCH_WINDOWS = 1024

# Entropy terms are stored as integer multiples of this unit so that rounding errors do not accumulate.
_FIXED_POINT_UNIT = 2.0**-32


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace a ``secrets`` column with the result of ``find_secret_spans``. All rows are preserved."""
    return docs.withColumn("secrets", find_secret_spans(text_col))


def redact_documents(
    docs: DataFrame, text_col: str = "text", length: str | None = None
) -> DataFrame:
    """Redact secrets and update the ``length`` column, if given, for redacted rows. Other columns are unchanged."""
    spans_col = get_unique_column_name(docs, "secrets")
    redacted = docs.withColumn(spans_col, find_secret_spans(text_col)).withColumn(
        text_col, redact(text_col, spans_col)
    )
    if length:
        redacted = redacted.withColumn(
            length, when(size(spans_col) > 0, F.length(text_col)).otherwise(col(length))
        )
    return redacted.drop(spans_col)


def find_secret_spans(
    text: Column | str,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return secrets as an array of ``(kind, start, end)``, using zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by detector order. Spans of the same kind never overlap. The allow list applies
    only to the entropy test and never suppresses a known pattern. Null or empty text yields an empty array.
    """
    content = null_to_empty(text)
    matches = [_find_pattern_matches(content, pattern) for pattern in patterns] + [
        _find_entropy_matches(content, char_class, allow_list)
        for char_class in char_classes
    ]
    kinds = lit([detector.kind for detector in (*patterns, *char_classes)])

    def tag_with_rank(rank: int) -> Column:
        return transform(
            matches[rank],
            lambda match: _struct(start=match.start, rank=lit(rank), end=match.end),
        )

    sorted_spans = sort_array(concat(*map(tag_with_rank, range(len(matches)))))
    return transform(
        sorted_spans,
        lambda span: _struct(kind=kinds[span.rank], start=span.start, end=span.end),
    )


def redact(
    text: Column | str,
    secrets: Column | str = "secrets",
    marker: str = REDACTION_MARKER,
) -> Column:
    """Replace each span with ``marker``, merging overlapping spans. Null text stays null."""

    def replace_spans(spans: Column) -> Column:
        # UTF-32 is fixed-width, so taking a substring does not require scanning from the start of the text.
        inputs = _struct(
            wide=encode(text, "UTF-32"), reach=_prefix_scan(spans.end, greatest)
        )
        return _let(
            inputs,
            lambda inputs: _join_unredacted_segments(
                inputs.wide, spans.start, inputs.reach, marker
            ),
        )

    return _let(
        secrets,
        lambda spans: coalesce(when(size(spans) > 0, replace_spans(spans)), text),
    )


def meets_entropy_threshold(candidate: Column, char_class: CharacterClass) -> Column:
    """Check whether any window of the candidate meets the entropy threshold, stopping at the first matching chunk."""
    chunk_pattern = f"(?s)(?=(.{{1,{STRETCH_WINDOWS + char_class.window - 1}}})).{{1,{STRETCH_WINDOWS}}}"
    overlapping_chunks = regexp_extract_all(candidate, lit(chunk_pattern), 1)
    return exists(
        overlapping_chunks, lambda chunk: _has_high_entropy_window(chunk, char_class)
    )


def _has_high_entropy_window(chunk: Column, char_class: CharacterClass) -> Column:
    """Check whether any sliding window over the chunk meets the entropy threshold.

    For symbol counts ``c`` in a window of size ``w``, the entropy is ``log2(w) - sum(c * log2(c)) / w``. Each step
    changes two counts, so only two terms of the sum need updating.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(window + 1)
    ]
    term_deltas = lit(
        [terms[count + 1] - terms[count] for count in range(window)]
    ).cast("array<long>")
    max_total = round(
        window * (math.log2(window) - char_class.least_bits) / _FIXED_POINT_UNIT
    )
    initial_state = _struct(
        counts=array_repeat(lit(0), len(char_class.alphabet)),
        total=lit(0).cast("long"),
        reached=lit(False),
    )

    def slide_window(state: Column, step: Column) -> Column:
        def update_count(count: Column, symbol: Column) -> Column:
            return (
                when(symbol == step.enters, count + 1)
                .when(symbol == step.leaves, count - 1)
                .otherwise(count)
            )

        total = state.total + term_deltas[state.counts[step.enters]]
        total -= zeroifnull(term_deltas[state.counts[step.leaves] - 1])
        next_state = _struct(
            counts=transform(state.counts, update_count),
            total=total,
            reached=step.is_full & (total <= max_total),
        )
        return when(
            state.reached | step.enters.eqNullSafe(step.leaves), state
        ).otherwise(next_state)

    def scan(symbols: Column) -> Column:
        steps = transform(
            symbols,
            lambda symbol, i: _struct(
                enters=symbol, leaves=get(symbols, i - window), is_full=i >= window - 1
            ),
        )
        # A window with n distinct symbols has at most log2(n) bits of entropy.
        has_enough_symbols = size(array_distinct(symbols)) >= 2**char_class.least_bits
        return (
            has_enough_symbols & aggregate(steps, initial_state, slide_window).reached
        )

    alphabet = lit(char_class.alphabet)
    return _let(
        transform(split(chunk, ""), lambda character: instr(alphabet, character) - 1),
        scan,
    )


def _find_pattern_matches(text: Column, detector: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(regexp_extract(match.value, detector.pattern, detector.group))
            >= detector.least_length
        )

    return F.filter(_find_regex_matches(text, detector.pattern), is_long_enough)


def _find_entropy_matches(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        allowed_patterns = (*allow_list, *char_class.lookalikes)
        is_allowed = match.value.rlike(
            "|".join(f"(?:{pattern})" for pattern in allowed_patterns) or "(?!)"
        )
        return ~is_allowed & meets_entropy_threshold(match.value, char_class)

    char_pattern = (
        "["
        + "".join(f"\\x{{{ord(character):x}}}" for character in char_class.alphabet)
        + "]"
    )
    return F.filter(
        _find_regex_matches(text, f"{char_pattern}{{{char_class.window},}}"), is_secret
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)`` structs."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            try_add,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: _struct(
                start=end - F.length(value), end=end, value=value
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return _let(
        values,
        lambda values: when(size(values) > 0, add_offsets(values)).otherwise(array()),
    )


def _join_unredacted_segments(
    wide: Column, starts: Column, reach: Column, marker: str
) -> Column:
    """Join the segments of UTF-32 text ``wide`` outside all spans. ``reach`` is the running maximum of span ends."""

    def decode_segment(start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        with_bom = concat(
            lit(codecs.BOM_UTF32_BE), substring(wide, 4 * start + 1, 4 * (end - start))
        )
        return when(start <= end, decode(with_bom, "UTF-32"))

    ends = array_append(starts, (F.length(wide) / 4).cast("int"))
    return array_join(zip_with(array_prepend(reach, 0), ends, decode_segment), marker)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride each pass. Appending one element at a time is quadratic."""

    def combine_at_stride(acc: Column, reach: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i >= reach, combine(acc[i - reach], value)).otherwise(
                value
            ),
        )

    def scan(values: Column) -> Column:
        strides = F.filter(
            lit([2**power for power in range(31)]), lambda reach: reach < size(values)
        )
        return aggregate(strides, values, combine_at_stride)

    return _let(values, scan)


def _let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it inside every lambda."""
    return transform(array(value), body)[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
