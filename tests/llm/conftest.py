"""Fixtures for the reference tokenizers whose output the operators must match."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapewright.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from tapewright.llm.tasks import read_vocabulary


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def tokenize(tokenizer):
    """Encode each text as token IDs with the reference tokenizer."""

    def encode_texts(texts: list[str | None]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    return encode_texts


@pytest.fixture(scope="session")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
