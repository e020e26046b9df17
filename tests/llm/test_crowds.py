"""Test that splitting hot LSH buckets prunes template-only matches without losing similar pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    expected_components,
    documents,
    apply_random_edits,
    generate_text,
)
from tripwake.llm.crowds import PrefixFilter
from tripwake.llm.jaccard_join import JaccardJoin
from tripwake.llm.minhash import LshBanding, ngram_hashes
from tripwake.llm.texts import Texts

# The template has 100 n-grams, so appending 25 words gives a Jaccard similarity of exactly 0.8.
TEMPLATE = generate_text(-1000, 104)


def brute_force_similar_pairs(texts: list[str]) -> list[tuple[int, int]]:
    word_lists = [text.lower().split() for text in texts]
    ngram_sets = [set(zip(*(words[k:] for k in range(5)))) for words in word_lists]
    pairs = combinations(enumerate(ngram_sets), 2)
    return [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)]


def make_template_variants() -> list[str]:
    """Return the template with a growing shared suffix, and with other near-threshold suffixes."""
    suffix = generate_text(5000, 70).split()
    variants = [" ".join([TEMPLATE, *suffix[:n]]) for n in range(0, 70, 5)]
    return variants + [
        f"{TEMPLATE} {generate_text(6000 + n, n)}" for n in (3, 12, 13, 24, 25, 26)
    ]


def make_hot_bucket_df(spark, texts: list[str]):
    df = documents(spark, texts).selectExpr(
        "doc_id AS id", "binary(text)", "array(7L) AS crowds"
    )
    return df.withColumn("crowd_size", lit(len(texts)))


@pytest.mark.parametrize("sample_texts, most_common", [(0, 1000), (4, 1000), (32, 50)])
def test_similar_texts_share_a_bucket_regardless_of_sample(
    spark, sample_texts, most_common
):
    texts = make_template_variants()
    split_df = PrefixFilter(5, 0.8, sample_texts, most_common).split(
        make_hot_bucket_df(spark, texts)
    )
    buckets = dict(split_df.collect())
    similar_pairs = brute_force_similar_pairs(texts)
    assert (0, len(texts) - 2) in similar_pairs
    assert all(
        set(buckets[left]) & set(buckets[right]) for left, right in similar_pairs
    )
    assert buckets[len(texts) - 1] == []


def test_hot_bucket_of_near_duplicates_is_not_split(spark):
    near_duplicates = make_hot_bucket_df(
        spark, [apply_random_edits(TEMPLATE, n, 1) for n in range(40)]
    )
    assert PrefixFilter(5, 0.8).split(near_duplicates) is None


def get_ids_in_small_buckets(join: JaccardJoin, texts: list[str]) -> set[int]:
    banding = LshBanding.for_recall(join.threshold, join.recall, join.max_hashes)
    bands = banding.band_hashes(*ngram_hashes(Texts.of(pa.array(texts)), join.ngram))
    _, bucket_ids, sizes = np.unique(bands, return_inverse=True, return_counts=True)
    is_small = (sizes > 1) & (sizes <= join.crowd_texts)
    return set(np.flatnonzero(is_small[bucket_ids].any(axis=1)))


def test_prunes_template_only_matches_from_hot_buckets(spark, monkeypatch):
    pages = [f"{TEMPLATE} {generate_text(n, 32)}" for n in range(400)]
    texts = (
        pages
        + [apply_random_edits(page, n, 1) for n, page in enumerate(pages[:20])]
        + make_template_variants()
    )
    original_in_blocks = JaccardJoin._in_blocks
    candidate_ids = set()

    def spy_in_blocks(join, candidates):
        candidate_ids.update(row.id for row in candidates.select("id").collect())
        return original_in_blocks(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_in_blocks", spy_in_blocks)
    join = JaccardJoin(crowd_texts=16)
    non_duplicate_ids = set(range(20, 400))
    actual = join.classes(documents(spark, texts))
    clusters = expected_components(range(len(texts)), brute_force_similar_pairs(texts))
    expected = [(n, *degree_and_root) for n, degree_and_root in clusters.items()]
    assert_same_rows(actual.select("doc_id", "n_links", "class_id"), expected)
    assert (
        candidate_ids & non_duplicate_ids
        == get_ids_in_small_buckets(join, texts) & non_duplicate_ids
    )
    assert len(candidate_ids & non_duplicate_ids) < len(non_duplicate_ids) / 5
