"""Synthetic texts and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces   around  ",
    "It's THEY'RE we've I'm she'll he'd don't 'tis ''s !'s 'r 'v 'l 'rx 'l' rock'n'roll '",
    "1234567890 3.14 ½ ² ٣٤ Ⅻ",
    "İstanbul ΣΊΣΥΦΟΣ Straße ẞ ǅ \u212a",
    "e\u0301 A\u030a J\u030c \u0301 a\u0323\u0307 \u1100\u1161\u11a8 \U00011935\U00011930",
    "no\u00a0break\u2003em\u3000wide\u0085next\u200bzero\x1cseparator\ufeffmark\u2028line",
    "漢字かな交じり文、そして한국어",
    "🙂👩‍👩‍👧 🇫🇷 \U0010ffff \U000e0041",
    "nul\x00byte \x7f \ufffd",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext <|endoftext|>\u0338 </w> a</w>",
    "<s> </s> <unk> <0x41> ▁marked▁▁text▁",
    "-" * 333 + "=" * 77 + "z" * 1001,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return frame(spark, "doc_id long, text string", enumerate(texts))


def read_sample_documents(data_dir: str) -> list[dict]:
    return pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()


def random_texts(
    seed: int, parts: Sequence[str], count: int, max_parts: int
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


def words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def long_text(seed: int, n_words: int) -> str:
    """Generate text from a small vocabulary, averaging about eight bytes per word."""
    return " ".join(random.Random(seed).choices(words(seed, 2_000), k=n_words))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
