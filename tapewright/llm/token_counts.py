"""Exact token counts without materializing the tokens.

Texts are split into fixed-length chunks, which a counting transducer processes in parallel. This gives each
chunk a state map from every possible entry state to its exit state and emitted token count. A parallel prefix
scan composes the maps, so no text is ever scanned sequentially from start to end.
"""

import json
import re
import unicodedata
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.normalizers import NFC

from tapewright.llm.arrays import to_code_points, lengths_to_offsets
from tapewright.llm.count_transducer import (
    SPECIAL_TOKEN_MARKER,
    START_STATE,
    CountTransducer,
    is_compilable,
)
from tapewright.llm.frames import null_to_empty
from tapewright.llm.tasks import map_texts, read_vocabulary

CHUNK_LENGTH = 128
# Number of preceding characters searched for whitespace when predicting a chunk's entry state.
LOOKBACK_LENGTH = 24
# A worker clears its cache of compiled transitions above this size to bound memory usage.
MAX_TRANSITIONS = 2_000_000

_SLICE_BYTES = 2**21
_SPACE = ord(" ")
_UNUSED = -1

_get_transducer = lru_cache(maxsize=1)(CountTransducer)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, which matches ``tokenizers`` output without added special tokens.

    A special token that appears in the text counts as one token. Null or empty text has zero bytes and tokens.
    All rows are preserved, no shuffle is needed, and existing columns with these names are replaced.
    """
    n_bytes = octet_length(null_to_empty(text_col)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(text_col, tokenizer_path)}
    )


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Return a column with the number of tokens in each text."""
    tokenizer_file = read_vocabulary(tokenizer_path)
    config = json.loads(tokenizer_file)
    if not is_compilable(config):
        raise ValueError(
            "Only lower-casing byte-pair tokenizers with word ends can be compiled"
        )
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    return map_texts(
        text, partial(_count, tokenizer_file, special_pattern), "long", _SLICE_BYTES
    )


def _count(tokenizer_file: bytes, special: re.Pattern, texts: pa.Array) -> pa.Array:
    transducer = _get_transducer(tokenizer_file)
    if len(transducer) > MAX_TRANSITIONS:
        transducer.forget()
    padded = [
        _pad_last_chunk(_normalize_nfc(special.sub(SPECIAL_TOKEN_MARKER, text)))
        for text in texts.to_pylist()
    ]
    chunks = to_code_points("".join(padded)).reshape(-1, CHUNK_LENGTH)
    cumulative_counts = np.concatenate(
        ([0], compose_state_maps(*build_state_maps(transducer, chunks)))
    )
    return pa.array(
        np.diff(
            cumulative_counts[
                lengths_to_offsets([len(text) // CHUNK_LENGTH for text in padded])
            ]
        )
    )


def _normalize_nfc(text: str) -> str:
    """Normalize to NFC. ``unicodedata`` is used only as a pre-check, because its tables differ from the tokenizer's."""
    if unicodedata.is_normalized("NFC", text):
        return text
    return SPECIAL_TOKEN_MARKER.join(
        map(NFC().normalize_str, text.split(SPECIAL_TOKEN_MARKER))
    )


def _pad_last_chunk(text: str) -> str:
    """Pad with at least one space so that the transducer flushes pending tokens before the next text."""
    return text + " " * (CHUNK_LENGTH - len(text) % CHUNK_LENGTH)


def build_state_maps(
    transducer: CountTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and entry state, return the index of the next chunk's entry state and the emitted token count.

    A chunk's entry states cover all possible exit states of the previous chunk. The first is predicted from that
    chunk's tail, and is the only one unless a very long word spans the boundary.
    """
    is_inside_word = ~(chunks == _SPACE).any(axis=1)
    entries, exits, counts = (np.empty((len(chunks), 0), np.int64) for _ in range(3))
    new_entries = _predict_entry_states(transducer, chunks)
    while (is_new := new_entries != _UNUSED).any():
        new_exits = np.full(len(chunks), _UNUSED)
        emitted = np.zeros(len(chunks), np.int64)
        new_exits[is_new], emitted[is_new] = _run_transducer(
            transducer, new_entries[is_new], chunks[is_new]
        )
        entries = np.c_[entries, new_entries]
        exits = np.c_[exits, new_exits]
        counts = np.c_[counts, emitted]
        new_entries = _find_missing_entry_states(entries, new_exits, is_inside_word)
    next_indices = (
        exits[:, :, None] == np.roll(entries, -1, axis=0)[:, None, :]
    ).argmax(axis=2)
    return next_indices, counts


def compose_state_maps(next_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk, using the Hillis-Steele (1986) prefix scan."""
    next_indices = next_indices.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(counts):
        entry_indices = next_indices[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_indices, axis=1
        )
        next_indices[stride:] = np.take_along_axis(
            next_indices[stride:], entry_indices, axis=1
        )
        stride *= 2
    return counts[:, 0]


def _run_transducer(
    transducer: CountTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(chunks), np.int64)
    for code_points in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, code_points)
        total += emitted
    return states, total


def _predict_entry_states(
    transducer: CountTransducer, chunks: np.ndarray
) -> np.ndarray:
    tails = chunks[:-1, -LOOKBACK_LENGTH:]
    is_before_space = np.logical_or.accumulate(tails[:, ::-1] == _SPACE, axis=1)[
        :, ::-1
    ]
    exits, _ = _run_transducer(
        transducer,
        np.full(len(tails), START_STATE),
        np.where(is_before_space, _SPACE, tails),
    )
    return np.concatenate(([START_STATE], exits))


def _find_missing_entry_states(
    entries: np.ndarray, new_exits: np.ndarray, is_inside_word: np.ndarray
) -> np.ndarray:
    """Return the new exit states that are not yet entry states of the next chunk.

    Each is also propagated to later chunks of the same word. A word with a repeating pattern cycles through a few
    states, which would otherwise propagate by only one chunk per pass.
    """

    def mask_known_states(states: np.ndarray) -> np.ndarray:
        return np.where((entries == states[:, None]).any(axis=1), _UNUSED, states)

    missing = mask_known_states(np.concatenate(([_UNUSED], new_exits[:-1])))
    is_source = (missing != _UNUSED) | ~is_inside_word
    return mask_known_states(
        missing[np.maximum.accumulate(np.where(is_source, np.arange(len(missing)), 0))]
    )
