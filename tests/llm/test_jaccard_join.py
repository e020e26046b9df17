"""Test the MinHash LSH join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    expected_components,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import read_rows
from tripwake.llm import jaccard_join, queries
from tripwake.llm.jaccard_join import JaccardJoin
from tripwake.llm.minhash import LshBanding, ngram_hashes
from tripwake.llm.texts import Texts


def brute_force_similarities(
    texts: dict[int, str | None],
) -> dict[tuple[int, int], float]:
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    ngrams = {
        doc_id: {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
        for doc_id, words in sorted(words_by_id.items())
        if words
    }
    similarities = (
        (
            (a, b),
            (overlap := len(ngrams[a] & ngrams[b]))
            / (len(ngrams[a]) + len(ngrams[b]) - overlap),
        )
        for a, b in combinations(ngrams, 2)
    )
    return {pair: similarity for pair, similarity in similarities if similarity >= 0.8}


def assert_duplicate_clusters(result, texts: dict) -> None:
    expected = expected_components(texts, brute_force_similarities(texts))
    assert_same_rows(
        result,
        [
            (doc_id, root, degree, doc_id == root)
            for doc_id, (degree, root) in expected.items()
        ],
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 60_000)
    return [
        *(generate_text(seed, 80) for seed in range(10, 40)),
        *(apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(90)),
        *[base_text] * 40,
        *(make_numbered_words(8 * n, 8 * n + 104) for n in range(30)),
        *(
            make_numbered_words(900, 932),
            make_numbered_words(900, 939),
            make_numbered_words(900, 931),
        ),
        *(
            long_text,
            apply_random_edits(long_text, 1, 50),
            long_text[: len(long_text) // 2],
        ),
        *(None, None, "", " \n", "two words", "Two\twords", "two words more", "é"),
    ]


def test_lsh_banding_reaches_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9, max_hashes=64)
    assert (
        banding.recall_at(0.8)
        >= 0.9
        > LshBanding(banding.bands - 1, banding.rows).recall_at(0.8)
    )
    paired_texts = [
        make_numbered_words(100 * n, 100 * n + size)
        for n in range(2000)
        for size in (44, 54)
    ]
    bands = banding.band_hashes(*ngram_hashes(Texts.of(pa.array(paired_texts)), 5))
    measured_recall = np.mean((bands[::2] == bands[1::2]).any(axis=1))
    assert measured_recall == pytest.approx(banding.recall_at(0.8), abs=0.02)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, max_hashes=8)


def test_clusters_and_degrees_match_brute_force(spark, texts):
    assert_duplicate_clusters(
        JaccardJoin().classes(documents(spark, texts)), dict(enumerate(texts))
    )


def test_matches_brute_force_with_small_blocks_and_no_broadcast(
    spark, texts, tiny_limits
):
    result = JaccardJoin(block_ngrams=2000).classes(documents(spark, texts))
    assert_duplicate_clusters(result, dict(enumerate(texts)))


def test_large_near_duplicate_cluster_skips_pairwise_tile_comparison(
    spark, monkeypatch
):
    base_text = generate_text(1, 300)
    texts = [
        apply_random_edits(base_text, seed, 1 if seed % 100 else 6)
        for seed in range(1200)
    ]
    original_tiles = jaccard_join._tiles
    row_counts = []

    def spy_tiles(blocked_df):
        row_counts.append(original_tiles(blocked_df).count())
        return original_tiles(blocked_df)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    result = JaccardJoin(block_ngrams=6000).classes(documents(spark, texts))
    assert_duplicate_clusters(result, dict(enumerate(texts)))
    assert row_counts[0] <= 3 * len(texts)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, texts):
    edges, membership = JaccardJoin(block_ngrams=4000).pairs(documents(spark, texts))
    canonical_ids = [
        texts.index(text) if text and text.strip() else n
        for n, text in enumerate(texts)
    ]
    assert_same_rows(membership, enumerate(canonical_ids))
    expected = brute_force_similarities(
        {doc_id: texts[doc_id] for doc_id in canonical_ids}
    )
    assert_same_rows(
        edges, [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_deduplicate_handles_edge_case_rows_and_preserves_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (-5, text),
        (-5, text),
        (3, text),
        (None, text),
        (4, None),
        (6, None),
        (6, "a"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(-5, text), (4, None), (6, "a")]
    )
    assert JaccardJoin().classes(docs.limit(0)).collect() == []


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert_duplicate_clusters(queries.near_duplicate_classes(spark, sample_dir), texts)
