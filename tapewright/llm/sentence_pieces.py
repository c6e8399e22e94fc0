"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle."""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from tapewright.llm.arrays import lengths_to_offsets
from tapewright.llm.frames import with_struct_fields
from tapewright.llm.piece_model import PieceType, parse_model
from tapewright.llm.piece_transducer import PieceTransducer
from tapewright.llm.tasks import (
    to_binary_array,
    map_texts,
    prepare_session,
    read_vocabulary,
    slices,
    get_text_buffers,
)

# Larger slices contain more repeated words, each of which is encoded only once.
_SLICE_BYTES = 2**21
# Maps Python's surrogate escapes for invalid UTF-8 bytes to the replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Encode ``text_col`` as piece ids in ``ids_col``, using the shortest path through the model's transducer.

    The ids match ``sentencepiece`` output without BOS and EOS tokens. Null or empty text yields an empty array.
    Ties between paths go to the one with the longer last piece. All rows are preserved, and an existing
    ``ids_col`` is replaced.
    """
    model_file = _read_model(model_path)
    return docs.withColumn(
        ids_col,
        map_texts(text_col, partial(_encode, model_file), "array<int>", _SLICE_BYTES),
    )


def encode_with_round_trip_check(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Like ``encode_pieces``, but decode in the same pass and flag in ``round_trip`` whether the text is unchanged."""
    encode_fn = partial(_encode_with_round_trip_check, _read_model(model_path))
    result = map_texts(
        text_col,
        encode_fn,
        "struct<ids: array<int>, round_trip: boolean>",
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, result, "ids", "round_trip")


def decode_pieces(
    docs: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col`` by concatenating the surface forms of the pieces.

    Control pieces produce no text, null and out-of-vocabulary ids decode as the unknown piece, and each invalid
    UTF-8 byte becomes U+FFFD. A null array yields an empty string. All rows are preserved, and an existing
    ``text_col`` is replaced.
    """
    model_file = _read_model(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(model_file, id_lists)

    prepare_session()
    return docs.withColumn(
        text_col, arrow_udf(decode, "string")(coalesce(ids_col, array()))
    )


def _read_model(path: str) -> bytes:
    """Read and validate a model file, so that an unsupported model fails on the driver before any task starts."""
    model_file = read_vocabulary(path)
    _get_decoder(model_file)
    return model_file


class _Decoder:
    """The deterministic inverse of the transducer, mapping piece ids back to text."""

    def __init__(self, model_file: bytes):
        model = parse_model(model_file)
        strip_leading_space = model.adds_space or model.collapses_spaces
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and kind == PieceType.NORMAL
                else surface
            )
            for surface, kind in zip(model.surfaces, model.kinds)
        ]
        self._size = len(initial_surfaces)
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        self._reads_text = np.array(model.kinds) != PieceType.CONTROL
        # The second half holds the surface form that each piece has at the start of a text.
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())

    def decode(self, ids: pa.Array, lengths: np.ndarray) -> pa.Array:
        ids = ids.fill_null(self._unknown).to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        non_control_indices = np.append(np.flatnonzero(self._reads_text[ids]), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self._size
        data, piece_offsets = get_text_buffers(self._surfaces.take(ids))
        return pa.array(
            map(
                _decode_utf8, to_binary_array(data, piece_offsets[offsets]).to_pylist()
            ),
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_decoder(model_file: bytes) -> _Decoder:
    return _Decoder(model_file)


@lru_cache(maxsize=1)
def _get_transducer(model_file: bytes) -> PieceTransducer:
    return PieceTransducer(parse_model(model_file))


def _encode(model_file: bytes, texts: pa.Array) -> pa.Array:
    return _get_transducer(model_file).encode(texts)


def _decode(model_file: bytes, id_lists: pa.Array) -> pa.Array:
    decoder = _get_decoder(model_file)
    lengths = pc.list_value_length(id_lists).to_numpy()
    return pa.concat_arrays(
        [
            decoder.decode(id_lists[batch].flatten(), lengths[batch])
            for batch in slices(lengths)
        ]
    )


def _encode_with_round_trip_check(model_file: bytes, texts: pa.Array) -> pa.Array:
    ids = _encode(model_file, texts)
    return pa.StructArray.from_arrays(
        [ids, pc.equal(_decode(model_file, ids), texts)], ["ids", "round_trip"]
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
