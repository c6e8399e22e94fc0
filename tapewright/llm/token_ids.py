"""Encode text with a ``tokenizers`` file into binary token ids for training."""

import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Encoding, Tokenizer

from tapewright.llm.arrays import (
    VectorizedCache,
    find_words,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
)
from tapewright.llm.count_transducer import is_compilable
from tapewright.llm.tasks import (
    to_binary_array,
    map_texts,
    read_vocabulary,
    get_text_buffers,
)

ID_TYPE = np.dtype("<u4")
# A worker clears its cache when it holds more words or ids than these limits, to bound memory usage.
MOST_WORDS = 950_000
MAX_IDS = 5_000_000
# The tokenizer uses about 200 bytes of memory per input byte, so longer words are tokenized in windows of this length.
WINDOW_LENGTH = 2**14


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Return token ids as little-endian uint32 bytes, without added special tokens. Null is treated as empty."""
    return map_texts(text, partial(_encode, read_vocabulary(tokenizer_path)), "binary")


class Encoder:
    """An encoder that passes each text to the tokenizer in full."""

    def __init__(self, tokenizer_file: bytes):
        tokenizer = Tokenizer.from_buffer(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._read = partial(tokenizer.encode, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text within them."""
        return self._tokenize(texts.to_pylist())

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.extend(self._ids_of(text))
            offsets.append(len(ids))
        return np.asarray(ids, ID_TYPE), np.array(offsets)

    def _ids_of(self, text: str) -> Iterable[int]:
        return self._read(text).ids


class WordEncoder(Encoder):
    """An encoder for tokenizers that drop whitespace. Caches words by 64-bit hash and tokenizes only cache misses."""

    def __init__(self, tokenizer_file: bytes):
        super().__init__(tokenizer_file)
        # A window boundary can truncate a contraction or special token, affecting tokens this many characters back.
        self._margin = max(map(len, ["'re", *self._specials]))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._places) > MOST_WORDS or self._used > MAX_IDS:
            self._forget()
        data, offsets = get_text_buffers(texts)
        starts, lengths = find_words(data, offsets)
        hashes = hash_words(data, starts, lengths).view(np.int64)
        ranges = self._places.get(
            hashes,
            lambda misses: self._learn(data.tobytes(), starts[misses], lengths[misses]),
        )
        counts = ranges & 0xFFFFFFFF
        return (
            self._ids.take(concat_ranges(ranges >> 32, counts)),
            lengths_to_offsets(counts)[np.searchsorted(starts, offsets)],
        )

    def _ids_of(self, text: str) -> Iterable[int]:
        return (
            self._read(text).ids
            if len(text) <= WINDOW_LENGTH
            else self._in_windows(text)
        )

    def _in_windows(self, word: str) -> Iterable[int]:
        """Tokenize a long word in overlapping windows, each starting at a token boundary of the previous one.

        A token sequence is a word's byte-pair encoding if every adjacent pair is the encoding of its own text, so two
        windows can be joined at a shared token. If the second starts with a different token, the first is extended.
        """
        start, end = 0, WINDOW_LENGTH
        window = self._read(word[:end])
        while end < len(word):
            n_tokens, n_chars = _find_last_split_point(
                word[start:end], window, max(self._margin, (end - start) // 64)
            )
            next_window = self._read(word[start + n_chars : end + WINDOW_LENGTH])
            if n_tokens and next_window.ids[0] == window.ids[n_tokens]:
                yield from window.ids[:n_tokens]
                start = start + n_chars
                end = end + WINDOW_LENGTH
                window = next_window
            else:
                end += end - start
                window = self._read(word[start:end])
        yield from window.ids

    def _forget(self) -> None:
        self._places, self._ids, self._used = VectorizedCache(), np.empty(0, ID_TYPE), 0

    def _learn(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Cache the ids of new words and return their ranges in the id buffer, packed as ``offset << 32 | count``."""
        words = [
            data[start:end].decode()
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        ids, offsets = self._tokenize(words)
        base_offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate((self._ids, np.empty(self._used, ID_TYPE)))
        self._ids[base_offset : self._used] = ids
        return base_offset + offsets[:-1] << 32 | np.diff(offsets)


@lru_cache(maxsize=1)
def encoder_of(tokenizer_file: bytes) -> Encoder:
    """Return the encoder for a tokenizer, cached per process."""
    return (WordEncoder if is_compilable(json.loads(tokenizer_file)) else Encoder)(
        tokenizer_file
    )


def _find_last_split_point(text: str, tokens: Encoding, margin: int) -> tuple[int, int]:
    """Return the token index and character offset of the last safe split before the margin, or ``(0, 0)`` if none.

    A split is safe if the token starts on a character boundary with no adjacent combining marks.
    """
    for index in reversed(range(1, len(tokens))):
        (_, prev_end), (start, _) = tokens.token_to_chars(
            index - 1
        ), tokens.token_to_chars(index)
        if prev_end <= start < len(text) - margin and not any(
            map(_is_combining_mark, text[start - 1 : start + 2])
        ):
            return index, start
    return 0, 0


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


def _encode(tokenizer_file: bytes, texts: pa.Array) -> pa.Array:
    return to_binary_array(*encoder_of(tokenizer_file).encode(texts))
