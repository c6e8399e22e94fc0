"""Tests for the shortest-path SentencePiece transducer, compared with the sentencepiece library."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tapewright.llm import piece_transducer
from tapewright.llm.piece_model import PieceType, parse_model
from tapewright.llm.piece_transducer import PieceTransducer
from tapewright.llm.queries import PIECE_MODEL, sentence_piece_ids
from tapewright.llm.sentence_pieces import (
    decode_pieces,
    encode_with_round_trip_check,
    encode_pieces,
)
from tapewright.llm.tasks import read_vocabulary
from tests.building import collect_dict, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    make_documents,
    get_executed_plan,
    random_texts,
    read_sample_documents,
)

# Protobuf fragments that each override one setting when appended to a serialized model.
WITH_BYTE_FALLBACK = b"\x12\x03\x98\x02\x01"
WITHOUT_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
COLLAPSING_SPACES = b"\x1a\x02\x20\x01"


def test_query_ids_match_sentencepiece(spark, small_dir, processor):
    expected = {
        doc["doc_id"]: processor.encode(doc["text"])
        for doc in read_sample_documents(small_dir)
    }
    rows = collect_tuples(sentence_piece_ids(spark, small_dir))
    assert sorted(rows) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]


def test_encodes_and_decodes_edge_case_duplicate_and_long_texts(spark, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text(1, 350_000),
        "x" + "a" * 100_001 + " " * 9_999,
    ]
    docs = make_documents(spark, texts).withColumns(
        {"ids": lit("replaced"), "whole": lit("kept")}
    )
    decoded = decode_pieces(encode_pieces(docs, PIECE_MODEL), PIECE_MODEL)
    assert sorted(collect_tuples(decoded)) == [
        (doc_id, (text or "").replace("▁", " "), processor.encode(text or ""), "kept")
        for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in get_executed_plan(decoded)


def test_round_trip_fails_only_for_whitespace_marker(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS).withColumn("whole", lit(1))
    result_df = encode_with_round_trip_check(docs, PIECE_MODEL)
    assert collect_dict(result_df, "text", "round_trip") == {
        text: "▁" not in (text or "") for text in EDGE_CASE_TEXTS
    }
    assert result_df.columns == ["doc_id", "text", "whole", "ids", "round_trip"]


@pytest.mark.parametrize("settings", [b"", WITHOUT_DUMMY_PREFIX, COLLAPSING_SPACES])
def test_encoding_of_concatenated_pieces_matches_sentencepiece(
    processor, monkeypatch, settings
):
    monkeypatch.setattr(piece_transducer, "MOST_PAIRS", 20_000)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(processor.vocab_size())
    ]
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + pieces
        + random_texts(2, pieces, 2_000, 6)
    )
    texts += random_texts(3, " -=.a*\n▁", 2_000, 60)
    model_bytes = read_vocabulary(PIECE_MODEL) + settings
    encoded = PieceTransducer(parse_model(model_bytes)).encode(pa.array(texts))
    assert encoded.to_pylist() == SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(texts)


def test_unigram_model_ids_match_sentencepiece():
    def serialize_piece(text: str, score: float, piece_type: PieceType) -> bytes:
        message = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(message)]) + message

    # The pieces and scores are synthetic. Multiples of 1/16 sum without rounding error, producing exact ties.
    rng = random.Random(5)
    vocabulary = sorted({*"▁abé", *random_texts(6, "▁abéc", 300, 5)} - {""})
    pieces = [
        serialize_piece("<unk>", 0, PieceType.UNKNOWN),
        *(serialize_piece(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(text, -rng.randint(32, 200) / 16, PieceType.NORMAL)
        for text in vocabulary
    ]
    model_bytes = b"".join(pieces) + WITH_BYTE_FALLBACK
    texts = random_texts(7, "  aaabbbééc🙂", 3_000, 40) + random_texts(
        8, "abé", 20, 400
    )
    encoded = PieceTransducer(parse_model(model_bytes)).encode(pa.array(texts))
    assert encoded.to_pylist() == SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(frame, processor):
    rng = random.Random(4)
    rows = [[], [1, 2], [1, 264, 2], [0, 264], [35, 264], [28705, 264]]
    rows += [rng.choices(range(3, 600), k=rng.randint(1, 9)) for _ in range(500)]
    expected = [*map(processor.decode, rows), "", " ⁇  ⁇  ⁇ "]
    docs = frame(
        "doc_id long, ids array<int>", enumerate([*rows, None, [None, -1, 32_000]])
    )
    assert collect_dict(decode_pieces(docs, PIECE_MODEL), "doc_id", "text") == dict(
        enumerate(expected)
    )


def test_all_null_input_encodes_to_empty_ids(spark):
    assert collect_tuples(
        encode_with_round_trip_check(make_documents(spark, [None]), PIECE_MODEL)
    ) == [(0, None, [], True)]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        parse_model(read_vocabulary(PIECE_MODEL) + WITHOUT_BYTE_FALLBACK)
