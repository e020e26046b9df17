"""Tests that each pipeline stage removes its injected defects and leaves other data unchanged."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tripwake.llm.tables import SCHEMAS

PASSAGE = generate_text(9001, 60)
LEAK = generate_text(9002, 30)
# Documents with injected defects, keyed by document ID.
PLANTED_DOCS = {
    200: generate_text(9003, 90).upper().replace(" ", "!! "),
    201: generate_text(0, 150),
    202: apply_random_edits(generate_text(1, 150), 1, 1),
    203: f"{generate_text(9004, 99)}\n{PASSAGE}",
    204: f"{PASSAGE}\n{generate_text(9005, 99)}",
    205: f"{generate_text(9006, 99)} {LEAK}",
    206: None,
}


def write_documents(spark, data_dir, texts: dict) -> list[str]:
    docs = [
        (doc_id, text, None, f"s{doc_id % 3}" if doc_id % 7 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": docs + docs[:1],
        "labels": [
            (doc_id, int(doc_id < 100), None) for doc_id in texts if doc_id < 200
        ],
        "benchmark": [(1, LEAK), (2, None)],
    }
    for table_name, rows in tables.items():
        df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS[table_name]))
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet").columns


def test_each_stage_writes_expected_output(spark, tmp_path):
    clean_docs = {n: generate_text(n, 150) for n in range(100)}
    low_quality_docs = {
        n: generate_text(n, 90).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    columns = write_documents(
        spark, tmp_path, clean_docs | low_quality_docs | PLANTED_DOCS
    )
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    def read_stage_output(stage: str) -> dict:
        docs_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert (
            docs_df.columns == columns
            and docs_df.where("n_chars != length(text)").isEmpty()
        )
        return dict(docs_df.select("doc_id", "text").collect())

    expected = clean_docs | {n: PLANTED_DOCS[n] for n in range(201, 206)}
    assert read_stage_output("quality") == expected
    del expected[201], expected[202]
    assert read_stage_output("near_duplicates") == expected
    expected[204] = expected[204].removeprefix(PASSAGE)
    assert read_stage_output("repeated_passages") == expected
    del expected[205]
    assert read_stage_output("decontamination") == expected
    assert read_stage_output("mixing").items() <= expected.items()
    total_words = sum(len(text.split()) for text in expected.values())
    for source, weight in {"s0": 5, "s1": 2, "s2": 1, None: 5}.items():
        sampled_words = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert sampled_words == pytest.approx(total_words * weight / 13, abs=80)


def test_handles_empty_corpus(spark, tmp_path):
    columns = write_documents(spark, tmp_path, {})
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == columns and mixed_df.collect() == []
