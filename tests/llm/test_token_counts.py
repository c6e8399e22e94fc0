"""Tests for token counts (transducer and prefix scan) and token ids, compared with the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tapewright.llm import token_ids
from tapewright.llm.arrays import to_code_points
from tapewright.llm.count_transducer import CountTransducer
from tapewright.llm.queries import WORD_TOKENIZER, document_token_counts
from tapewright.llm.tasks import read_vocabulary
from tapewright.llm.token_counts import (
    compose_state_maps,
    count_tokens,
    build_state_maps,
)
from tests.building import collect_dict, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    make_documents,
    get_executed_plan,
    random_texts,
    read_sample_documents,
    words,
)


def test_query_counts_match_reference_tokenizer(spark, medium_dir, tokenize):
    docs = read_sample_documents(medium_dir)
    counts = map(len, tokenize([doc["text"] for doc in docs]))
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        for doc, count in zip(docs, counts)
    ]
    assert sorted(collect_tuples(document_token_counts(spark, medium_dir))) == sorted(
        expected
    )


def test_counts_tokens_in_edge_case_random_and_long_texts(spark, tokenizer, tokenize):
    tokens = sorted(token.replace("</w>", " ") for token in tokenizer.get_vocab())
    characters = [
        chr(code_point)
        for code_point in range(1, 0x20000, 7)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text(1, 300_000),
        "".join(words(2, 8_000)),
        "x" + "ha" * 20_000,
    ]
    texts += random_texts(3, "'''stremvld S!1é\u0301\n", 1_500, 12) + random_texts(
        4, tokens, 1_500, 8
    )
    texts += random_texts(5, characters, 300, 20)
    docs = make_documents(spark, texts).withColumn("n_tokens", lit("replaced"))
    counts_df = count_tokens(docs.coalesce(2), WORD_TOKENIZER)
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(texts, tokenize(texts))
    ]
    assert [
        row[1:]
        for row in sorted(collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens"))
    ] == expected
    assert "Exchange" not in get_executed_plan(counts_df)


def test_invalid_utf8_byte_counts_as_replacement_character(spark, tokenize):
    # The text is intentionally invalid UTF-8.
    counts_df = count_tokens(
        spark.sql("SELECT CAST(X'61FF62' AS string) AS text"), WORD_TOKENIZER
    )
    assert collect_tuples(counts_df, "n_bytes", "n_tokens") == [
        (3, len(tokenize(["a\ufffdb"])[0]))
    ]


def test_words_spanning_chunks_need_few_entry_states(tokenize):
    transducer = CountTransducer(read_vocabulary(WORD_TOKENIZER))
    text = (
        "so"
        + "o" * 3_001
        + "!" * 2_003
        + " it's "
        + "".join(words(6, 200))
        + "ab" * 900
    )
    for chunk_size in (7, 64):
        transducer.forget()
        chunks = to_code_points(
            text + " " * (chunk_size - len(text) % chunk_size)
        ).reshape(-1, chunk_size)
        next_states, counts = build_state_maps(transducer, chunks)
        assert compose_state_maps(next_states, counts)[-1] == len(tokenize([text])[0])
        assert 1 < counts.shape[1] < 64


def test_prefix_scan_matches_sequential_state_transitions():
    rng = np.random.default_rng(7)
    next_states = rng.integers(0, 4, (77, 4))
    counts = rng.integers(0, 9, (77, 4))
    state, emitted = 0, []
    for chunk in range(77):
        emitted.append(counts[chunk, state])
        state = next_states[chunk, state]
    assert (compose_state_maps(next_states, counts) == np.cumsum(emitted)).all()


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(make_documents(spark, []), "byte_bpe_50k.json")


@pytest.mark.parametrize("path", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, path):
    reference = Tokenizer.from_buffer(read_vocabulary(path))
    actual = collect_dict(
        make_documents(spark, EDGE_CASE_TEXTS).coalesce(1),
        "text",
        token_ids.token_ids("text", path),
    )
    for text, ids in actual.items():
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == reference.encode(text or "", add_special_tokens=False).ids
        )


@pytest.mark.parametrize("window_length", [20, 37, 300])
def test_windowed_encoding_matches_whole_word_encoding(
    monkeypatch, tokenize, window_length
):
    monkeypatch.setattr(token_ids, "WINDOW_LENGTH", window_length)
    unspaced = ["".join(text.split()) for text in EDGE_CASE_TEXTS[1:]]
    texts = [
        "".join(words(9, 500)),
        "x" + "ha" * 900,
        "z" * 2_001,
        "a" + "\u0323\u0307" * 400 + "b" * 400,
    ]
    texts += random_texts(10, unspaced, 40, 30) + random_texts(
        11, "".join(unspaced[:-1]), 100, 900
    )
    texts += random_texts(12, "'''stremvldS!1é\u0301", 100, 900) + random_texts(
        13, "漢字かな、。\u3000", 40, 900
    )
    ids, offsets = token_ids.WordEncoder(read_vocabulary(WORD_TOKENIZER)).encode(
        pa.array(texts)
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == tokenize(texts)


def test_long_text_without_spaces_is_tokenized_in_bounded_windows(
    monkeypatch, tokenize
):
    encoder = token_ids.WordEncoder(read_vocabulary(WORD_TOKENIZER))
    input_lengths = []
    original_read = encoder._read
    monkeypatch.setattr(
        encoder,
        "_read",
        lambda text: input_lengths.append(len(text)) or original_read(text),
    )
    for text in (
        "".join(words(14, 15_000, "漢字かな交じり文")),
        "/".join(words(15, 15_000, "aB3xQ9z")),
        "z" * 100_001,
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenize([text])[0]
    assert max(input_lengths) < 2 * token_ids.WINDOW_LENGTH


def test_word_cache_eviction_does_not_change_ids(monkeypatch, tokenize):
    monkeypatch.setattr(token_ids, "MOST_WORDS", 500)
    encoder = token_ids.WordEncoder(read_vocabulary(WORD_TOKENIZER))
    for text in ["", *(long_text(8, count) for count in (200, 400, 900, 300))]:
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenize([text])[0]
