"""The automaton finds what sliding every window finds. Items are made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tripwake.llm import queries
from tripwake.llm.automaton import Automaton
from tripwake.llm.decontamination import Decontaminator
from tripwake.llm.tables import SCHEMAS
from tripwake.llm.texts import lengths_to_bounds


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=5), max_size=12),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_automaton_reports_each_match_once_across_lanes(patterns, chunk):
    patterns, text = [[1, 2, 3], *patterns], 7 * chunk
    lengths = np.array(list(map(len, patterns)))
    automaton = Automaton(
        np.concatenate(patterns), lengths_to_bounds(lengths)[:-1], lengths
    )
    expected = {
        (start, start + len(pattern), final_state)
        for pattern, final_state in zip(patterns, automaton.finals)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.find(np.array(text, int)))) == sorted(expected)


def test_windows_and_hits_do_not_cross_document_boundaries(spark):
    benchmark = spark.createDataFrame([(1, "a b")], SCHEMAS["benchmark"])
    docs = spark.createDataFrame(
        list(enumerate(["é a", "", "b é a b", "a b"])), DOCS_SCHEMA
    ).coalesce(1)
    hits = [
        list(map(tuple, row.hits))
        for row in Decontaminator().mark(docs, benchmark).collect()
    ]
    assert hits == [[], [], [(2, 4, 4, 7)], [(0, 2, 0, 3)]]


def test_duplicate_documents_get_hits_from_all_shards(spark, tiny_limits):
    items = [(n, generate_text(n, 12)) for n in range(6)]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    text = " ".join(text for _, text in items)
    docs = with_conflicting_columns(
        documents(spark, [text] * 30 + [None, generate_text(9, 12)])
    )
    annotated = Decontaminator(automaton_bytes=200).mark(docs, benchmark)
    expected = [(72, 1, list("012345"))] * 30 + [(0, 0, [])] * 2
    assert_same_rows(annotated.selectExpr("n_hit", "size(hits)", "item_ids"), expected)


def test_hit_offsets_refer_to_original_text(spark):
    items = [(10, "Wer wöhnt wo, und warum?", "Im Wald"), (9, "und warum nicht", None)]
    benchmark = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    text = "😀 WER -- wöhnt\nwo und (warum) nicht? Nie im Walde, nur... im_wald."
    decontaminator = Decontaminator(window=4, item_text_cols=("question", "answer"))
    (row,) = decontaminator.mark(documents(spark, [text]), benchmark).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (13, 8, ["10", "9"])
    matched_texts = [text[hit.start : hit.end] for hit in row.hits]
    assert matched_texts == ["WER -- wöhnt\nwo und (warum) nicht", "im_wald"]


@pytest.mark.parametrize("automaton_bytes", [2**19, 100])
def test_overlapping_and_nested_windows_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)
    items = [
        (n, rng.choices(["a", "aa", "b", "É", "é"], k=rng.randint(3, 9)))
        for n in range(20)
    ]
    texts = [
        rng.choices(["a", "aa", "b", "É", "é"], k=rng.randint(0, 40)) for _ in range(60)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        matches = [
            (str(item_id), pos + k)
            for item_id, item_words in items
            for size in [min(4, len(item_words))]
            for start in range(len(item_words) - size + 1)
            for pos in range(len(words))
            if words[pos : pos + size] == item_words[start : start + size]
            for k in range(size)
        ]
        expected.append(
            (
                doc_id,
                len({pos for _, pos in matches}),
                sorted({item_id for item_id, _ in matches}),
            )
        )
    benchmark = spark.createDataFrame(
        [(n, " ".join(item_words)) for n, item_words in items], SCHEMAS["benchmark"]
    )
    docs = documents(spark, [", ".join(words) for words in texts])
    annotated = Decontaminator(4, automaton_bytes).mark(docs, benchmark)
    assert_same_rows(annotated.select("doc_id", "n_hit", "item_ids"), expected)


def test_handles_edge_case_rows_without_shuffle(spark):
    leaked_text = generate_text(1, 12)
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (None, "nameless item"),
        (2, None),
        (3, "?!"),
    ]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "a nameless item"),
        (3, f"{generate_text(2, 10**5)} {leaked_text}"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    annotated = Decontaminator().mark(docs, benchmark)
    assert "Exchange" not in get_physical_plan(annotated)
    assert_same_rows(
        annotated.select("n_words", "n_hit", "item_ids"),
        [(0, 0, [])] * 3 + [(3, 2, []), (100_012, 12, ["1"])],
    )
    clean_df = Decontaminator().drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows[:3])
    assert Decontaminator().drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert Decontaminator().mark(docs.limit(0), benchmark).collect() == []


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    overlap = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap, queries.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert not overlap.where("contaminated").isEmpty()
