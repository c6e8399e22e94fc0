"""Compile a BPE tokenizer with end-of-word suffixes into a deterministic transducer that counts tokens.

A token sequence is a word's byte-pair encoding if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). A nondeterministic automaton can therefore hypothesise the current token from
those allowed after the previous one. Weighted subset construction (Mohri, 1997) determinises that automaton: a state
is a set of hypotheses, each with a pending token count, and a transition emits the minimum of those counts.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tapewright.llm.arrays import VectorizedCache, concat_ranges

START_STATE = 0
# Placeholder for a special token in the input. It is a lone surrogate, so it cannot occur in valid text.
SPECIAL_TOKEN_MARKER = "\ud800"

# The normaliser steps and pre-tokenizer pattern that the transducer hard-codes.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE = "space"
_LETTER = "letter"
_NUMBER = "number"
_MARK = "mark"

# Sentinels that sort before and after every byte symbol, respectively.
_WORD_END, _BEYOND = "\0", "\uffff"
# A path is packed as hypothesis_id * _GUESS + pending token count.
_GUESS = 2**16
_INFINITE_RANK = 2**31 - 1

Paths = Sequence[int]


class Vocabulary:
    """BPE tokens, sorted for prefix lookups, with merge indexes that determine which tokens can be adjacent."""

    def __init__(self, model: dict):
        def mark_word_end(token: str) -> str:
            return token.replace(model["end_of_word_suffix"], _WORD_END)

        self.tokens = sorted(map(mark_word_end, model["vocab"]))
        self._places = {token: index for index, token in enumerate(self.tokens)}
        pairs = [
            tuple(
                map(mark_word_end, pair.split(" ") if isinstance(pair, str) else pair)
            )
            for pair in model["merges"]
        ]
        self._made_by = {
            left + right: (left, right, rank)
            for rank, (left, right) in enumerate(pairs)
        }
        if len(self._made_by) < len(pairs):
            raise ValueError("Each token must be made by one merge only")
        self._merges = _RankedIndex(
            (self._places[left], rank, self._places[right])
            for left, right, rank in self._made_by.values()
        )
        self._fronts = _RankedIndex(
            (*prefix, index)
            for index, token in enumerate(self.tokens)
            for prefix in self._edge(token, side=0)
        )

    def starting_with(self, prefix: str) -> range:
        return range(
            bisect_left(self.tokens, prefix), bisect_left(self.tokens, prefix + _BEYOND)
        )

    def followers(self, token: str) -> int:
        """Return a bitmask of the tokens that can follow ``token`` without a merge crossing their boundary."""
        suffix_ids, merge_ranks = np.array(self._edge(token, side=1)).T
        ranks, right_ids = self._merges.between(suffix_ids, 0, merge_ranks)
        may_follow = np.ones(len(self.tokens), bool)
        may_follow[self._fronts.between(right_ids, ranks, _INFINITE_RANK + 1)[1]] = (
            False
        )
        return int.from_bytes(np.packbits(may_follow, bitorder="little"), "little")

    def _edge(self, token: str, side: int) -> list[tuple[int, int]]:
        """Return (subtoken index, parent merge rank) along the left (0) or right (1) edge of a token's merge tree."""
        subtokens = [(self._places[token], _INFINITE_RANK)]
        while merge := self._made_by.get(token):
            token = merge[side]
            subtokens.append((self._places[token], merge[2]))
        return subtokens


class CountTransducer:
    """Token counter over the code points of NFC text. Whitespace flushes pending tokens and resets to ``START_STATE``.

    The full automaton is too large to materialise, so each transition is compiled lazily on first use.
    """

    def __init__(self, tokenizer_file: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._vocabulary = Vocabulary(json.loads(tokenizer_file)["model"])
        self._describe = cache(self._describe)
        self.forget()

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return len(self._transitions)

    def forget(self) -> None:
        """Clear the compiled states and transitions. This invalidates existing state ids."""
        self._guesses = _IdMapper(("", 2 ** len(self._vocabulary.tokens) - 1))
        self._states = _IdMapper((_SPACE, 0))
        self._after_token: dict[str, int] = {}
        self._after_symbol: dict[int, Paths] = {}
        self._transitions = VectorizedCache()

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point and return the next states and emitted token counts."""
        keys = states << 21 | code_points
        packed = self._transitions.get(
            keys, lambda misses: [self._compile(key) for key in keys[misses].tolist()]
        )
        return packed >> 16, packed & 0xFFFF

    def _compile(self, key: int) -> int:
        state, code_point = divmod(key, 2**21)
        mode, *paths = self._states.values[state]
        is_special = code_point == ord(SPECIAL_TOKEN_MARKER)
        for character in " " if is_special else self._describe(chr(code_point))[0]:
            mode, paths = self._read(mode, paths, character)
        emitted = min(path % _GUESS for path in paths)
        return (
            self._states.number((mode, *[path - emitted for path in paths])) << 16
            | emitted + is_special
        )

    def _read(self, mode: str, paths: Paths, character: str) -> tuple[str, Paths]:
        """Apply the word pattern to a character. ``mode`` is the current word's class or a contraction prefix."""
        if mode.startswith("'"):
            buffered = mode + character
            if buffered in _CONTRACTIONS:
                return _SPACE, self._extend(paths, buffered + _WORD_END)
            if any(contraction.startswith(buffered) for contraction in _CONTRACTIONS):
                return buffered, paths
            mode, paths = _MARK, self._extend(paths, "'")
            for buffered_char in buffered[1:]:
                mode, paths = self._read(mode, paths, buffered_char)
            return mode, paths
        _, char_class, symbols = self._describe(character)
        if char_class != mode or char_class == _NUMBER:
            paths = paths if mode == _SPACE else self._extend(paths, _WORD_END)
            if character == "'":
                return character, paths
        return char_class, self._extend(paths, symbols)

    def _describe(self, character: str) -> tuple[str, str, str]:
        """Return a character's normalised form, class and byte symbols, using the tokenizer's own Unicode tables."""
        normalized = self._tokenizer.normalizer.normalize_str(character)
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if not split(character):
            return normalized, _SPACE, ""
        char_class = (
            _LETTER
            if len(split("a" + character)) == 1
            else _MARK if len(split("!" + character)) == 1 else _NUMBER
        )
        return normalized, char_class, split(character)[0][0]

    def _extend(self, paths: Paths, symbols: str) -> Paths:
        for symbol in symbols:
            paths = [
                next_path + path % _GUESS
                for path in paths
                for next_path in self._onward(path // _GUESS, symbol)
            ]
        return paths

    def _onward(self, hypothesis_id: int, symbol: str) -> Paths:
        """Return a hypothesis's successor paths for a symbol, which may extend a token, end one, both or neither.

        A hypothesis is the token prefix read so far and a bitmask of the allowed tokens with that prefix.
        """
        key = hypothesis_id * _GUESS + ord(symbol)
        if key not in self._after_symbol:
            prefix, allowed = self._guesses.values[hypothesis_id]
            before = self._vocabulary.starting_with(prefix)
            after = self._vocabulary.starting_with(prefix + symbol)
            allowed = allowed >> after.start - before.start & (1 << len(after)) - 1
            is_end = (
                allowed & 1 and self._vocabulary.tokens[after.start] == prefix + symbol
            )
            extended = (
                (self._guesses.number((prefix + symbol, allowed - is_end)) * _GUESS,)
                if allowed - is_end
                else ()
            )
            self._after_symbol[key] = extended + (
                (self._guess_after(prefix + symbol) * _GUESS + 1,) if is_end else ()
            )
        return self._after_symbol[key]

    def _guess_after(self, token: str) -> int:
        if token.endswith(_WORD_END):
            return START_STATE
        if token not in self._after_token:
            self._after_token[token] = self._guesses.number(
                ("", self._vocabulary.followers(token))
            )
        return self._after_token[token]


class _RankedIndex:
    """Sorted index of (subtoken, merge rank, value) triples, queried by subtoken and rank range."""

    def __init__(self, triples: Iterable[tuple[int, int, int]]):
        parts, ranks, values = np.fromiter(triples, (np.int64, 3)).T
        order = np.argsort(parts << 32 | ranks)
        self._keys = (parts << 32 | ranks)[order]
        self._values = values[order]

    def between(
        self, parts: np.ndarray, low: np.ndarray | int, high: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks and values with ``low <= rank < high`` for each subtoken in ``parts``."""
        starts, ends = (
            np.searchsorted(self._keys, parts << 32 | rank) for rank in (low, high)
        )
        indices = concat_ranges(starts, ends - starts)
        return self._keys[indices] & 0xFFFFFFFF, self._values[indices]


class _IdMapper:
    """Assigns sequential ids to distinct values in insertion order."""

    def __init__(self, first: tuple):
        self.values, self._numbers = [first], {first: 0}

    def number(self, value: tuple) -> int:
        value_id = self._numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id


def is_compilable(config: dict) -> bool:
    """Return whether the transducer supports this tokenizer config, which must encode each word independently."""
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step.get("pattern", step["type"]) for step in pre_tokenizers]
        == [{"Regex": _WORD_PATTERN}, "ByteLevel"]
        and bool(config["model"].get("end_of_word_suffix"))
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
