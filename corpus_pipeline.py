"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its result is materialized as Parquet and read by the next stage, so losing
an executor recomputes at most part of one stage. All stages but the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tapewright.llm import language_id, packing, queries, secret_scan
from tapewright.llm.near_duplicates import drop_near_duplicates
from tapewright.session import build_session
from tapewright.sources.scratch import interim_tables, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles from the corpus labels, and drop documents that match no profile or have no letters."""
    return language_id.filter_identified_languages(
        docs, language_id.fit_language_profiles(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Documents without secrets are unchanged."""
    return secret_scan.redact_documents(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, and return each chunk with its ``ids`` and its position in a training sequence."""
    chunks = packing.tokenize_and_chunk(
        docs, queries.WORD_TOKENIZER, queries.END_ID, queries.CONTEXT_TOKENS
    )
    return packing.pack(chunks, queries.CONTEXT_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the final stage's result."""
    docs = queries.documents(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with interim_tables(spark) as materialize_interim:
        for stage in cleaning_stages:
            docs = materialize_interim(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="a new folder for the sequences"
    )
    options = parser.parse_args(arguments)
    packing.assemble_sequences(run(build_session(), options.data)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
