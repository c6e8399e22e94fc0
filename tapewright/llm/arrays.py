"""NumPy utilities for vectorized processing within a single task."""

from collections.abc import Callable

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Bit masks that select the first 0 to 8 bytes of a little-endian integer.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers, each of which permutes the unsigned 64-bit integers."""
    return mix64(np.arange(count, dtype=np.uint64) + (seed << 32)) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` when there are few duplicates."""
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start offsets and lengths in a byte buffer of concatenated texts, splitting on ASCII whitespace."""
    in_word = (data != 0x20) & (data - 0x09 > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading the whole range in 8-byte chunks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, num_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
    chunks = (
        uint64_view[starts[word_indices] + chunk_offsets]
        & _BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
        lengths_to_offsets(num_extra_chunks)[:-1],
    )
    return hashes


class VectorizedCache:
    """An open-addressing hash table that memoizes a function of 64-bit keys, with vectorized lookups."""

    _FREE = np.iinfo(np.int64).min

    def __init__(self) -> None:
        self._allocate(bits=12)

    def __len__(self) -> int:
        return self._size

    def get(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], list[int] | np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key. ``compute`` receives one index into ``keys`` per distinct uncached key."""
        _, entries = self._probe(keys)
        values = entries[:, 1]
        miss_indices = np.flatnonzero(entries[:, 0] != keys)
        if len(miss_indices):
            new_keys, first_indices, inverse = np.unique(
                keys[miss_indices], return_index=True, return_inverse=True
            )
            new_values = np.asarray(compute(miss_indices[first_indices]), np.int64)
            self._add(np.column_stack((new_keys, new_values)))
            values[miss_indices] = new_values[inverse]
        return values

    def _allocate(self, bits: int) -> None:
        self._bits, self._size, self._table = bits, 0, np.full((2**bits, 2), self._FREE)

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's slot, or the first free one, by linear probing. Return the slots and their entries."""
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - self._bits).view(np.int64)
        entries = self._table.take(slots, axis=0)
        unresolved = np.flatnonzero(entries[:, 0] != keys)
        while len(unresolved := unresolved[entries[unresolved, 0] != self._FREE]):
            slots[unresolved] = (slots[unresolved] + 1) % len(self._table)
            entries[unresolved] = self._table.take(slots[unresolved], axis=0)
            unresolved = unresolved[entries[unresolved, 0] != keys[unresolved]]
        return slots, entries

    def _add(self, entries: np.ndarray) -> None:
        if 2 * (self._size + len(entries)) > len(self._table):
            entries = np.concatenate(
                (self._table[self._table[:, 0] != self._FREE], entries)
            )
            self._allocate(bits=(2 * len(entries)).bit_length())
        self._size += len(entries)
        while len(entries):
            slots, _ = self._probe(entries[:, 0].copy())
            self._table[slots] = entries
            entries = entries[self._table[slots, 0] != entries[:, 0]]
