"""Test the pipeline from documents to packed sequences. The password in the test data is fake."""

import zlib

import numpy as np

import corpus_pipeline
from tests.building import collect_tuples
from tests.llm.test_queries import SCHEMAS
from tests.llm.texts import words

CLEAN, OTHER, SHORT, LONG = (
    " ".join(words(count, count, "aeistnr")) for count in (200, 150, 4, 3_000)
)
LEAKED_SECRET = "password: hunter2hunter2"
TEXTS = {
    1: CLEAN,
    2: CLEAN.upper() + " more",
    3: f"{OTHER} {LEAKED_SECRET} end",
    4: LONG,
    5: None,
    6: "",
    7: "12345 !!!",
    None: SHORT,
}
ROWS = [
    (doc_id, text, "en", None, text and len(text) or 0)
    for doc_id, text in TEXTS.items()
]
ROWS += [ROWS[0], (8, "совсем другой язык", None, "web", None)]


def test_stages_filter_deduplicate_and_redact_in_sequence(spark, frame):
    extra_columns = ("whole", "row_key", "secrets", "score")
    schema = SCHEMAS["documents"] + "".join(
        f", {name} string" for name in extra_columns
    )
    docs_df = frame(schema, [row + extra_columns for row in ROWS])
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "unused")
        assert result_df.dtypes == docs_df.dtypes
        stage_outputs.append(
            sorted(collect_tuples(result_df), key=lambda row: row[0] or 0)
        )
        docs_df = frame(schema, stage_outputs[-1])
    assert [[row[0] for row in rows] for rows in stage_outputs] == [
        [None, 1, 1, 2, 3, 4],
        [None, 1, 3, 4],
        [None, 1, 3, 4],
    ]
    redacted = TEXTS[3].replace(LEAKED_SECRET, "[SECRET]")
    assert stage_outputs[2] == [
        *stage_outputs[1][:2],
        (3, redacted, "en", None, len(redacted), *extra_columns),
        stage_outputs[1][3],
    ]


def test_run_packs_cleaned_texts(spark, frame, tmp_path, tokenize):
    frame(SCHEMAS["documents"], ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    expected = set()
    for doc_id in (None, 1, 3, 4):
        token_ids = np.array(
            [*tokenize([TEXTS[doc_id].replace(LEAKED_SECRET, "[SECRET]")])[0], 0], "<u4"
        )
        expected |= {
            (doc_id, start, zlib.crc32(token_ids[start : start + 2048]))
            for start in range(0, len(token_ids), 2048)
        }
    chunks = collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids_crc32"
    )
    assert len(chunks) == len(expected) and set(chunks) == expected


def test_cli_handles_empty_corpus(spark, frame, tmp_path):
    frame(SCHEMAS["documents"], []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "sequences")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "sequences"))
        .select("sequence_id", "ids", "offsets")
        .collect()
        == []
    )
