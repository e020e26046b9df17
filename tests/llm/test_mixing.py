"""Test that sampling with histogram thresholds matches sampling with a full sort by hash."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tests.compare import assert_same_rows
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tests.rows import read_rows
from tripwake.llm import queries
from tripwake.llm.mixing import SourceMixer, cyclic_weights, word_count

DOC_SIZES_SCHEMA = "doc_id long, source string, n long"
WEIGHTS_SCHEMA = "source string, weight double"


def run_mixer(spark, mixer: SourceMixer, rows: list, weights: list):
    sizes = mixer.sizes(spark.createDataFrame(rows, DOC_SIZES_SCHEMA), col("n"))
    return mixer.mark(
        sizes, mixer.plan(sizes, spark.createDataFrame(weights, WEIGHTS_SCHEMA))
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = spark.createDataFrame(
        zip([None, "b", "😀", "￿", "B", "", "b"]), "source string"
    )
    expected = [("", 5.0), ("B", 2.0), ("b", 1.0), ("￿", 5.0), ("😀", 2.0), (None, 1.0)]
    assert_same_rows(cyclic_weights(sources, (5, 2, 1)), expected)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 100),
        (3, "c", 400),
        (4, None, 390),
        (5, "unweighted", 100),
    ]
    weights = [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0), ("absent", 9.0)]
    targets = run_mixer(spark, SourceMixer(budgets=(1.0, 9.0)), rows, weights).select(
        "source", "targets"
    )
    assert dict(targets.collect()) == {
        "a": [30, 30],
        "b": [300, 300],
        "c": [335, 1200],
        None: [335, 1170],
        "unweighted": [0, 0],
    }


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_nested_budgets_match_sorting_by_hash(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(1)
    rows = [
        (n, rng.choice("aaaabc"), rng.choice([0, 1, 40, 900])) for n in range(30_000)
    ]
    mixer = SourceMixer(budgets=(0.01, 0.5, 1.5))
    annotated = run_mixer(spark, mixer, rows, [("a", 1.0), ("b", 1.0), ("c", 0.5)])
    annotated = annotated.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)
    ).collect()
    assert all(
        row.copies == sorted(row.copies) and row.copies[-1] <= 3 for row in annotated
    )
    for source in "abc":
        source_rows = [row for row in annotated if row.source == source]
        cumulative_sizes = [0, *accumulate(row.size for row in source_rows * 3)]
        for budget_index, target in enumerate(source_rows[0].targets):
            sampled_size = sum(
                row.size * row.copies[budget_index] for row in source_rows
            )
            assert abs(sampled_size - target) == min(
                abs(total - target) for total in cumulative_sizes
            )


def test_samples_edge_case_rows_and_preserves_columns_without_python_udfs(spark):
    rows = [
        (1, None, "a\tb\x0bc\xa0d"),
        (2, "s", None),
        (2, "s", None),
        (None, "t", "w " * 10**5),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )
    mixer = SourceMixer(budgets=(3.0,))
    sizes = mixer.sizes(docs, word_count("text"))
    assert_same_rows(sizes.select("size"), zip([3, 0, 0, 10**5]))
    sampled_df = mixer.take(docs, mixer.plan(sizes, cyclic_weights(sizes, [1])))
    assert sampled_df.columns == docs.columns and not re.search(
        "Python|Arrow|Sort", get_physical_plan(sampled_df)
    )
    assert_same_rows(sampled_df.select("doc_id"), zip([1, None] * 3))
    empty_df = sizes.limit(0)
    assert (
        mixer.take(
            empty_df, mixer.plan(empty_df, cyclic_weights(empty_df, [1]))
        ).collect()
        == []
    )


def test_source_mix_is_deterministic_and_meets_targets_on_sample_data(
    spark, sample_dir
):
    mix = queries.source_mix(spark, sample_dir).collect()
    assert_same_rows(queries.source_mix(spark, sample_dir), mix)
    docs = read_rows(sample_dir, "documents")
    sizes = [(row["doc_id"], len(row["text"].encode().split())) for row in docs]
    assert_same_rows((row[:2] for row in mix), sizes)
    targets = {row.source: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mix))
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
