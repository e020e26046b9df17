"""Tests for the line-level quality model: exact CRF marginals and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tripwake.llm import line_crf, queries
from tripwake.llm.line_features import FEATURES, extract_line_features
from tripwake.llm.quality import filter_by_quality, score_quality, train_quality_model
from tripwake.llm.tables import read_corpus_table
from tripwake.llm.texts import Texts


def generate_lines(seed: int, junk: bool) -> str:
    """Generate lines of synthetic prose, deliberately corrupted if `junk` is true."""
    text = "\n".join(
        generate_text(100 * seed + n, 10 + 9 * n) for n in range(1 + seed % 6)
    )
    return (text.upper() if seed % 3 else text.replace(" ", "### ")) if junk else text


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_lines(n, junk=n % 2) + f"\n{generate_lines(6 * n, n % 5 == 0)[:20]}"
        for n in range(300)
    ]
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return train_quality_model(
        with_conflicting_columns(documents(spark, texts)), labels
    )


def test_marginals_match_brute_force_enumeration():
    emissions = np.random.default_rng(1).normal(0, 2, 14)
    bounds = np.array([0, 1, 1, 3, 14])
    expected = []
    for doc_emissions in np.split(emissions, [1, 3]):
        label_sequences = np.array(list(product((0, 1), repeat=len(doc_emissions))))
        weights = np.exp(
            label_sequences @ doc_emissions
            + 1.3 * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected.extend(weights @ label_sequences / weights.sum())
    assert line_crf.compute_marginals(emissions, 1.3, bounds) == pytest.approx(expected)
    extreme_emissions = np.tile([500.0, -500.0, -500.0], 3000)
    assert np.isfinite(
        line_crf.compute_marginals(extreme_emissions, 99, np.array([0, 9000]))
    ).all()


def test_loss_gradient_matches_finite_differences():
    lines = extract_line_features(
        Texts.of(pa.array([generate_lines(n, n % 2) for n in range(12)]))
    )
    params, direction = np.random.default_rng(1).normal(
        0, 0.3, (2, 3 * len(FEATURES) + 4)
    )
    loss_fn = line_crf.make_loss_function(
        lines, np.arange(12) % 2, 0 * params, penalty=0.1
    )
    slope = (
        loss_fn(params + 1e-5 * direction)[0] - loss_fn(params - 1e-5 * direction)[0]
    ) / 2e-5
    assert loss_fn(params)[1] @ direction == pytest.approx(slope, rel=1e-3)


def test_computes_features_per_line_within_each_document():
    lines = extract_line_features(
        Texts.of(pa.array(["a b c\n\n  GO GO!\r\na b c.", " ", "a b c", "x x x x"]))
    )
    assert lines.bounds.tolist() == [0, 3, 3, 4, 5] and lines.lengths.tolist() == [
        5,
        6,
        6,
        5,
        7,
    ]
    features = dict(zip(FEATURES, lines.features.T))
    assert features["upper"] ** 2 == pytest.approx([0, 4 / 6, 0, 0, 0])
    assert (
        features["stutters"].tolist()
        == features["repeated_words"].tolist()
        == [0] * 4 + [0.75]
    )
    assert features["repeated_phrases"].tolist() == [0, 0, 0, 0, 0.25]


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(3, 40).upper(),
        generate_text(4, 20).upper(),
    ]
    (row,) = score_quality(documents(spark, ["\n".join(lines)]), model).collect()
    assert [score > 0.5 for score in row.line_scores] == [True, True, False, False]
    lengths = [len(line.encode()) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_edge_case_rows_without_shuffle(spark, model):
    long_text = "\n".join(generate_text(n, 20) for n in range(20_000))
    rows = [
        (1, None),
        (1, None),
        (2, " \n"),
        (None, long_text),
        (3, generate_lines(1, junk=True)),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).withColumn("score", lit(-1))
    scored_df = score_quality(docs_df, model)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and scored_df.columns.count("score") == 1
    )
    assert [round(row.score) for row in scored_df.collect()] == [0, 0, 0, 1, 0]
    assert filter_by_quality(docs_df, model, 0.7).select(
        "doc_id", "score"
    ).collect() == [(None, -1)]
    assert score_quality(docs_df.limit(0), model).collect() == []
    untrained_model = train_quality_model(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert filter_by_quality(docs_df, untrained_model, 0.7).count() == 2


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {
        row[0]: row[1]
        for row in read_corpus_table(spark, sample_dir, "labels").collect()
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    flipped_labels = spark.createDataFrame(flipped_labels, "doc_id long, quality int")
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scores = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert scores == sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )
