"""A SentencePiece model as a weighted transducer from text to pieces, over the tropical semiring.

The transducer is a cascade of three stages. The normalizer rewrites spaces. The lexicon is a trie whose arcs emit
a piece weighted by its negated score, with byte fallback for out-of-vocabulary characters. For BPE models, a
grammar then assigns infinite cost to adjacent pieces that the merges could never produce. The shortest path
therefore matches the ``sentencepiece`` segmentation for both unigram and BPE models.
"""

import math
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewright.llm.arrays import VectorizedCache, lengths_to_offsets, concat_ranges
from tapewright.llm.piece_model import SPACE_SYMBOL, PieceType, PieceModel
from tapewright.llm.tasks import to_binary_array, get_text_buffers

# Cost of encoding a character with byte fallback, on top of the cost of the rarest piece.
FALLBACK_PENALTY = 10.0
# A worker resets its piece pair cache once it exceeds this size, to bound memory use.
MOST_PAIRS = 2_000_000

_NONE = -1
_MAX_VECTORIZED_DEPTH = 64


class PieceTransducer:
    def __init__(self, model: PieceModel):
        self._rewrites = _build_normalizer_rules(model)
        self._lexicon = PieceTrie(model)
        self._grammar = PairGrammar(model) if model.merges_pairs else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids of each text.

        Every path passes through the boundaries that no piece can span, so the texts are split there and each
        distinct segment is encoded only once.
        """
        for pattern, replacement in self._rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        data, offsets = get_text_buffers(texts)
        boundaries = self._lexicon.unspanned(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        paths = self._shortest_paths(*get_text_buffers(segments.dictionary)).take(
            segments.indices
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(boundaries, offsets)), paths.values
        )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Compose each input with the cascade, and relax the arcs of all lattices together, from left to right.

        Each node keeps only its best incoming arc. This is exact under the grammar, as only one path has finite cost.
        """
        lengths = np.diff(offsets)
        input_indices = np.repeat(np.arange(len(lengths)), lengths)
        depths = concat_ranges(0, lengths)
        starts, pieces = self._lexicon.arcs(data, lengths[input_indices] - depths)
        order = np.argsort(
            depths[starts].astype(np.min_scalar_type(depths.max(initial=0))),
            kind="stable",
        )
        starts, pieces = starts[order], pieces[order]
        # Each input has a node before each of its bytes and one after the last.
        sources = starts + input_indices[starts]
        node_offsets = offsets + np.arange(len(offsets))

        distance = np.full(node_offsets[-1], np.inf)
        backpointers = np.full(node_offsets[-1], _NONE)
        distance[node_offsets[:-1]] = 0
        depth_offsets = lengths_to_offsets(
            np.bincount(depths[starts])[:_MAX_VECTORIZED_DEPTH]
        )
        for start, end in pairwise(depth_offsets):
            self._relax_all(
                distance, backpointers, sources[start:end], pieces[start:end]
            )
        self._relax_each(
            distance,
            backpointers,
            sources[depth_offsets[-1] :],
            pieces[depth_offsets[-1] :],
        )
        return self._trace_back(backpointers, node_offsets)

    def _relax_all(
        self,
        distance: np.ndarray,
        backpointers: np.ndarray,
        sources: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Relax arcs in one vectorized step. They start at the same depth, so their target nodes are all distinct."""
        targets = sources + self._lexicon.lengths[pieces]
        costs = distance[sources] + self._lexicon.weights[pieces]
        if self._grammar:
            costs[~self._grammar.allows(backpointers[sources], pieces)] = np.inf
        improved = np.flatnonzero(costs < distance[targets])
        distance[targets[improved]], backpointers[targets[improved]] = (
            costs[improved],
            pieces[improved],
        )

    def _relax_each(
        self,
        distance: np.ndarray,
        backpointers: np.ndarray,
        sources: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Relax arcs one at a time. Few inputs reach these depths, so batches would be too small to vectorize."""
        distance = memoryview(distance)
        backpointers = memoryview(backpointers)
        lengths = memoryview(self._lexicon.lengths)
        weights = memoryview(self._lexicon.weights)
        for source, piece in zip(memoryview(sources), memoryview(pieces)):
            target = source + lengths[piece]
            cost = distance[source] + weights[piece]
            if cost < distance[target] and (
                not self._grammar
                or self._grammar.stay_apart(backpointers[source], piece)
            ):
                distance[target], backpointers[target] = cost, piece

    def _trace_back(
        self, backpointers: np.ndarray, node_offsets: np.ndarray
    ) -> pa.ListArray:
        is_on_path = np.zeros(len(backpointers), bool)
        nodes = node_offsets[1:] - 1
        while len(nodes := nodes[backpointers[nodes] != _NONE]):
            is_on_path[nodes] = True
            nodes = nodes - self._lexicon.lengths[backpointers[nodes]]
        path_nodes = np.flatnonzero(is_on_path)
        offsets = np.searchsorted(path_nodes, node_offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), backpointers[path_nodes].astype(np.int32)
        )


class PieceTrie:
    """A byte-level trie of the vocabulary, with byte fallback arcs."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces
        kinds = np.array(model.kinds)
        vocab = {
            surfaces[piece]: piece
            for piece in np.flatnonzero(kinds == PieceType.NORMAL).tolist()
        }
        self._beginnings = sorted(
            {text[:end] for text in vocab for end in range(len(text) + 1)}
        )
        self._nodes = {prefix: node for node, prefix in enumerate(self._beginnings)}
        self._piece_at = np.array(
            [vocab.get(prefix, _NONE) for prefix in self._beginnings], np.int32
        )
        self._edges = VectorizedCache()

        self._byte_pieces = np.array(
            sorted(np.flatnonzero(kinds == PieceType.BYTE), key=surfaces.__getitem__),
            np.int32,
        )
        self.lengths = np.array([len(text) for text in surfaces])
        self.weights = -np.array(model.scores)
        self.weights[self._byte_pieces[~_is_continuation_byte(np.arange(256))]] = (
            self.weights.max() + FALLBACK_PENALTY
        )

        self._is_spanned = np.tile(_is_continuation_byte(np.arange(256)), 256)
        self._is_spanned[
            [first << 8 | second for text in vocab for first, second in pairwise(text)]
        ] = True

    def unspanned(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return safe split points: ``offsets`` plus the character boundaries whose byte pair occurs in no piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def arcs(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of each arc, traversing the trie from all characters at once."""
        char_starts = np.flatnonzero(~_is_continuation_byte(data))
        char_widths = np.diff(char_starts, append=len(data))
        has_piece = np.zeros(len(char_starts), bool)
        active = np.arange(len(char_starts))
        nodes = np.zeros(len(char_starts), np.int64)
        depth = 0
        starts = []
        pieces = []
        while len(active):
            nodes = self._follow(nodes << 8 | data[char_starts[active] + depth])
            active = active[nodes != _NONE]
            nodes = nodes[nodes != _NONE]
            depth = depth + 1
            node_pieces = self._piece_at[nodes]
            matched = active[node_pieces != _NONE]
            has_piece[matched[char_widths[matched] == depth]] = True
            starts.append(char_starts[matched])
            pieces.append(node_pieces[node_pieces != _NONE])
            has_more_bytes = bytes_left[char_starts[active]] > depth
            active = active[has_more_bytes]
            nodes = nodes[has_more_bytes]
        fallback_starts = concat_ranges(
            char_starts[~has_piece], char_widths[~has_piece]
        )
        return np.concatenate([*starts, fallback_starts]), np.concatenate(
            [*pieces, self._byte_pieces[data[fallback_starts]]]
        )

    def _follow(self, edges: np.ndarray) -> np.ndarray:
        def get_target(edge: int) -> int:
            return self._nodes.get(
                self._beginnings[edge >> 8] + bytes([edge & 0xFF]), _NONE
            )

        return self._edges.get(
            edges, lambda misses: [get_target(edge) for edge in edges[misses].tolist()]
        )


class PairGrammar:
    """Validates adjacent pieces. A pair is allowed if BPE-encoding its concatenated text yields the same pair."""

    def __init__(self, model: PieceModel):
        self._texts = [
            text.decode() if kind == PieceType.NORMAL else ""
            for text, kind in zip(model.surfaces, model.kinds)
        ]
        self._ranks = {
            text: -score for text, score in zip(self._texts, model.scores) if text
        }
        self._history = cache(self._history)
        self._pairs = VectorizedCache()

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        if len(self._pairs) > MOST_PAIRS:
            self._pairs = VectorizedCache()

        def check_pairs(misses: np.ndarray) -> list[bool]:
            return list(
                map(
                    self.stay_apart,
                    left_ids[misses].tolist(),
                    right_ids[misses].tolist(),
                )
            )

        return self._pairs.get(left_ids << 32 | right_ids, check_pairs) == 1

    def stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in order and check that no merge across their boundary takes priority."""
        if not self._texts[right]:
            return True
        if left == _NONE or not self._texts[left] or not self._history(right):
            return bool(self._history(right))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_suffix, left_rank), (right_prefix, _, right_rank) = next(
            left_steps
        ), next(right_steps)
        while (
            not left_rank
            > self._ranks.get(left_suffix + right_prefix, math.inf)
            <= right_rank
        ):
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                _, left_suffix, left_rank = next(left_steps)
            else:
                right_prefix, _, right_rank = next(right_steps)
        return False

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge rank) before each merge. Empty if merges cannot build the piece."""
        symbols, steps = list(self._texts[piece]), []
        while len(symbols) > 1:
            rank, i = min(
                (self._ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(symbols))
            )
            if rank == math.inf:
                return []
            steps.append((symbols[0], symbols[-1], rank))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*steps, (symbols[0], symbols[0], math.inf)]


def _build_normalizer_rules(model: PieceModel) -> list[tuple[str, str]]:
    """Return regex rules for Arrow to compile. Pieces are matched with plain spaces in place of ``SPACE_SYMBOL``."""
    rules = [
        (model.collapses_spaces, "^ +|( ) +", r"\1"),
        (model.adds_space, "(?s)^(.)", r" \1"),
        (True, SPACE_SYMBOL, " "),
        (model.collapses_spaces, " +$", ""),
    ]
    return [
        (pattern, replacement) for enabled, pattern, replacement in rules if enabled
    ]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
