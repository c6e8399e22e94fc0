"""Word shingling, MinHash signatures, and an inverted-index similarity join within a single task."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapewright.llm.arrays import (
    find_words,
    hash_words,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from tapewright.llm.tasks import get_text_buffers, slice_texts

SKETCH_TYPE = "struct<n_shingles: long, set_digest: binary, signature: array<long>>"

_VALUE_BITS = 55
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A shingle set holds the 64-bit hashes
    of all n-grams of ``words`` words; a text with fewer words forms a single shingle. Two sets match if their
    Jaccard similarity is at least ``percent`` percent. Signatures have ``coordinates`` values. The false negative
    probability is at most ``miss_chance``, and is highest for pairs exactly at the threshold.
    """

    percent: int = 80
    words: int = 5
    coordinates: int = 96
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.coordinates > 2 ** (63 - _VALUE_BITS)
            or not self.least_matches
        ):
            raise ValueError(
                "Needs 1 to 100 percent, and enough coordinates for the miss chance, but at most 256"
            )

    @property
    def least_matches(self) -> int:
        """Minimum number of matching coordinates. Each matches with probability equal to the Jaccard similarity."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        data, offsets = get_text_buffers(pc.ascii_lower(texts))
        word_starts, word_lengths = find_words(data, offsets)
        word_counts = np.diff(np.searchsorted(word_starts, offsets))
        # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
        padded_offsets = lengths_to_offsets(word_counts + self.words)
        word_hashes = np.zeros(padded_offsets[-1] + self.words, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(
            data, word_starts, word_lengths
        )
        multipliers = generate_odd_multipliers(self.words, seed=1)
        shingles = mix64(
            sum(
                word_hashes[i : i + padded_offsets[-1]] * multiplier
                for i, multiplier in enumerate(multipliers)
            )
        )
        sizes = np.maximum(word_counts - self.words + 1, word_counts > 0)
        return [
            sorted_distinct(shingles[start : start + size])
            for start, size in zip(padded_offsets.tolist(), sizes.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per non-empty set. Each entry packs a coordinate index with its MinHash value."""
        multipliers = generate_odd_multipliers(self.coordinates, seed=2)[:, None]
        min_hashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row,
                )
        return np.arange(self.coordinates) << _VALUE_BITS | (
            min_hashes % 2**_VALUE_BITS
        ).view(np.int64)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set digest and signature (empty if it has no shingles)."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        entries = self.signatures(
            [shingles for shingles in sets if len(shingles)]
        ).ravel()
        signatures = pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * self.coordinates).astype(np.int32), entries
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, signatures], ["n_shingles", "set_digest", "signature"]
        )

    def links(
        self, intersection_sizes: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            size + other_sizes - intersection_sizes
        )


def merge_components(
    texts: pa.Array,
    components: np.ndarray,
    prefixes: pa.Array,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the components of near-duplicate texts and return the smallest component id connected to each text.

    Texts already in the same component are never compared, so a near-duplicate group costs about one comparison
    per member. Rows of the largest component can be matched, but never probe the index themselves.
    """
    sets = [
        shingles
        for batch in slice_texts(texts)
        for shingles in similarity.shingle_sets(batch)
    ]
    index = _InvertedIndex(similarity.signatures(sets))
    intersections = _IntersectionCounter(sets)
    component_ids, labels = np.unique(components, return_inverse=True)
    has_probed = np.zeros(len(sets), bool)
    min_matches = similarity.least_matches
    for row in np.flatnonzero(labels != np.bincount(labels).argmax()):
        has_probed[row] = True
        size = intersections.sizes[row]
        sizes = intersections.sizes
        is_eligible = (
            ~has_probed
            & (labels != labels[row])
            & similarity.links(intersections.at_most(row), size, sizes)
        )
        if is_eligible.any():
            candidates, match_counts = index.collisions(
                row, prefixes[row].values.to_numpy(), is_eligible
            )
            candidates = candidates[match_counts >= min_matches]
            matched_labels = labels[
                [
                    row,
                    *candidates[
                        similarity.links(
                            intersections.exactly(row, candidates),
                            size,
                            sizes[candidates],
                        )
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return component_ids[labels]


class _InvertedIndex:
    """Maps each (coordinate, value) key to its posting list of rows."""

    def __init__(self, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self._signatures = signatures
        self._keys = signatures.ravel()[order]
        self._rows = order // signatures.shape[1]

    def collisions(
        self, row: int, prefix: np.ndarray, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible rows that share one of ``row``'s prefix keys, and their counts of matching coordinates.

        Only the prefix's short posting lists are scanned. The other coordinates are compared for those rows only.
        """
        starts, ends = (
            np.searchsorted(self._keys, prefix, side) for side in ("left", "right")
        )
        prefix_matches = np.bincount(
            self._rows[concat_ranges(starts, ends - starts)], minlength=len(is_eligible)
        )
        candidates = np.flatnonzero(is_eligible & (prefix_matches > 0))
        is_match = self._signatures[candidates] == self._signatures[row]
        return candidates, prefix_matches[candidates] + np.delete(
            is_match, prefix >> _VALUE_BITS, axis=1
        ).sum(axis=1)


class _IntersectionCounter:
    """Computes intersection sizes between full shingle sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._offsets = lengths_to_offsets(self.sizes)
        _, self._shingles, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._n_shared = np.add.reduceat(counts[self._shingles] > 1, self._offsets[:-1])
        self._marked_by = np.full(len(counts), -1, np.int32)

    def at_most(self, row: int) -> np.ndarray:
        """Return an upper bound on the intersection with each other row by excluding shingles unique to one set."""
        return np.minimum(self._n_shared[row], self._n_shared)

    def exactly(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._marked_by[self._shingles[self._offsets[row] : self._offsets[row + 1]]] = (
            row
        )
        is_shared = (
            self._marked_by[
                self._shingles[
                    concat_ranges(self._offsets[candidates], self.sizes[candidates])
                ]
            ]
            == row
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1]
        )
