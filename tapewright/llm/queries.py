"""Corpus operators with their standard settings, each applied to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tapewright.llm import language_id, packing, secret_scan
from tapewright.llm.frames import size_aware_join
from tapewright.llm.impact_search import ImpactIndex, quantize
from tapewright.llm.lm_scoring import score_cross_entropy_difference
from tapewright.llm.minhash import SimilarityConfig
from tapewright.llm.near_duplicates import find_near_duplicate_groups
from tapewright.llm.sentence_pieces import encode_with_round_trip_check
from tapewright.llm.token_counts import count_tokens
from tapewright.llm.url_filter import ALLOW, BLOCK, classify_urls
from tapewright.operators.sizing import repartition_small_scan

# Both paths are relative to TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 0
CONTEXT_TOKENS = 2048

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Unmatched pages are allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and a round-trip flag, which is false if the text contains the space marker."""
    encoded = encode_with_round_trip_check(documents(spark, data_dir), PIECE_MODEL)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_pieces"), "round_trip"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(documents(spark, data_dir), WORD_TOKENIZER)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts per pattern, a hash of those spans, and all pattern and entropy spans."""
    pattern_kinds = [
        secret_pattern.kind for secret_pattern in secret_scan.SECRET_PATTERNS
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus. Lower is better."""
    docs = documents(spark, data_dir)
    good_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    return score_cross_entropy_difference(
        docs, size_aware_join(docs, good_ids, "doc_id", "left_semi"), WORD_TOKENIZER
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding by quantized inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return ImpactIndex(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether deduplication keeps the document."""
    return find_near_duplicate_groups(documents(spark, data_dir), NEAR_DUPLICATE_CONFIG)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, marked ``held_out``, are excluded from training."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = documents(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    profiles = language_id.fit_language_profiles(docs.filter(~col("held_out")))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum in place of its ids."""
    chunks = packing.tokenize_and_chunk(
        documents(spark, data_dir), WORD_TOKENIZER, END_ID, CONTEXT_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )
