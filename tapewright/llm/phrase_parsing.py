"""Locally consistent parsing by deterministic coin tossing (Cole and Vishkin, 1986; Sahinalp and Vishkin, 1996).

A text is split into phrases of a few symbols, each phrase is hashed, and the hashes are parsed recursively until
one remains. Whether a phrase starts at a symbol depends only on the five symbols before it and the one after.
A passage therefore yields the same phrases at every level regardless of its position, except for a few at its ends.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tapewright.llm.arrays import (
    to_code_points,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
)

# Four rounds reduce 64-bit hashes to six labels, whose local maxima are two to ten positions apart.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = generate_odd_multipliers(16, seed=3)
(_REPEAT_FACTOR,) = generate_odd_multipliers(1, seed=4)


class ParseLevel(NamedTuple):
    """The phrases of a batch of texts at one parse level. Excludes texts already reduced to a single phrase."""

    texts: np.ndarray
    counts: np.ndarray
    names: np.ndarray
    lengths: np.ndarray


def parse(texts: list[str]) -> Iterator[ParseLevel]:
    """Yield the parse levels of all texts, bottom-up. Each level holds the text indices, the phrase count per text,
    and the phrase hashes (``names``) and lengths in code points."""
    counts = np.array([len(text) for text in texts])
    code_points = to_code_points("".join(texts))
    level = ParseLevel(
        np.flatnonzero(counts),
        counts[counts > 0],
        code_points,
        np.ones(len(code_points), np.int32),
    )
    while len(level.texts):
        level = _merge_phrases(_merge_runs(level))
        yield level
        if not (is_active := level.counts > 1).all():
            phrase_mask = np.repeat(is_active, level.counts)
            level = ParseLevel(
                level.texts[is_active],
                level.counts[is_active],
                level.names[phrase_mask],
                level.lengths[phrase_mask],
            )


def _merge_runs(level: ParseLevel) -> ParseLevel:
    """Collapse each run of equal symbols into one, since coin tossing requires adjacent symbols to differ."""
    is_start = np.append(True, level.names[1:] != level.names[:-1])
    starts, sizes = _get_group_spans(level, is_start)
    return _build_merged_level(
        level,
        starts,
        mix64(level.names.take(starts) + sizes.view(np.uint64) * _REPEAT_FACTOR),
    )


def _merge_phrases(level: ParseLevel) -> ParseLevel:
    """Merge symbols into phrases, starting a new phrase at each local maximum of the labels."""
    offsets = lengths_to_offsets(level.counts)
    labels = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _relabel_by_coin_tossing(labels, offsets[:-1])
    is_start = np.zeros(len(labels), bool)
    is_start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_start[offsets[1:] - 1] = False
    starts, sizes = _get_group_spans(level, is_start)
    return _build_merged_level(
        level,
        starts,
        _sum_groups(
            level.names * _POSITION_MULTIPLIERS.take(concat_ranges(0, sizes)), starts
        ),
    )


def _relabel_by_coin_tossing(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of its lowest bit that differs from the previous symbol.

    Adjacent labels remain distinct. The first symbol of each text uses bit 0.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _get_group_spans(
    level: ParseLevel, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_start[lengths_to_offsets(level.counts)[:-1]] = True
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def _build_merged_level(
    level: ParseLevel, starts: np.ndarray, hashes: np.ndarray
) -> ParseLevel:
    counts = np.diff(np.searchsorted(starts, lengths_to_offsets(level.counts)))
    return ParseLevel(level.texts, counts, hashes, _sum_groups(level.lengths, starts))


def _sum_groups(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the sum of each group. For short groups, this is several times faster than ``np.add.reduceat``."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1])
