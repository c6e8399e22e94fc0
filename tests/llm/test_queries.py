"""Tests that the corpus queries match their reference SQL and handle empty tables."""

import pyarrow.parquet as pq
import pytest

from tapewright.llm import queries, reference_sql
from tests.building import arrow_table
from tests.comparing import assert_same_rows, run_sql

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string",
}
QUERIES_WITH_REFERENCE_SQL = {
    queries.url_verdicts: reference_sql.URL_VERDICTS_SQL,
    queries.nearest_vectors: reference_sql.NEAREST_VECTORS_SQL,
    queries.near_copy_groups: reference_sql.NEAR_DUPLICATE_GROUPS_SQL,
}
QUERIES_WITHOUT_REFERENCE_SQL = (
    queries.sentence_piece_ids,
    queries.document_token_counts,
    queries.secret_report,
    queries.quality_scores,
    queries.predicted_languages,
    queries.packed_pieces,
)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir).toArrow(),
        run_sql(QUERIES_WITH_REFERENCE_SQL[query], medium_dir),
    )


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_REFERENCE_SQL, *QUERIES_WITHOUT_REFERENCE_SQL]
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
