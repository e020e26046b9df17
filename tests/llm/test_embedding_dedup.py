"""Test multi-index deduplication against brute force: high recall and no false positives."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import expected_components, with_conflicting_columns
from tests.rows import read_rows
from tripwake.llm import queries
from tripwake.llm.embedding_dedup import EmbeddingDedup
from tripwake.llm.multi_index import MultiIndex, ShardLayout

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    clusters = expected_components(range(len(vectors)), edges)
    return [(n, degree, root, n == root) for n, (degree, root) in clusters.items()]


def components(spark, dedup: EmbeddingDedup, vectors: np.ndarray) -> list:
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return sorted(dedup.components(df).collect())


def test_cells_are_traversed_in_distance_order():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 7))
    index = MultiIndex.fit(points, 6, rng)
    centroids = np.array([np.append(a, b) for a in index.first for b in index.second])
    by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    for n_cells in (1, 5, 36):
        assert np.array_equal(index.traverse(points, n_cells), by_distance[:, :n_cells])


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_cell_addresses_are_unique_and_shards_stay_within_one_row_or_column(parts):
    layout = ShardLayout(7, parts)
    cells = np.arange(49).reshape(7, 7)
    addresses = np.vstack(
        (layout.in_row(cells), layout.in_column(cells.T), layout.of_core(cells))
    )
    assert len(np.unique(addresses)) == 3 * 49
    assert [len(set(grid_line // layout.width)) for grid_line in addresses] == [
        parts
    ] * 21
    assert len(np.unique(addresses // layout.width)) == 21 * parts


def test_cells_in_one_row_and_one_column_map_to_two_shards():
    layout = ShardLayout(5, 1)
    cells = np.array([[12, 10, 11, 13, 2, 7, 17, 22]])
    addresses = layout.in_few_lines(cells, np.ones_like(cells, bool))
    assert len(np.unique(addresses // layout.width)) == 2


def test_split_shards_spanning_multiple_tiles_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(150, 12)), 4, axis=0) + rng.normal(
        0, 0.2, (600, 12)
    )
    actual = components(
        spark, EmbeddingDedup(recall=1, cell_rows=16, tile_values=96), vectors
    )
    assert [row[:4] for row in actual] == brute_force_dedup(vectors)


def test_recall_for_pairs_close_to_the_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2500, 48))
    vectors = np.vstack(
        (base_vectors, 3 * (base_vectors + rng.normal(0, 0.31, base_vectors.shape)))
    )
    actual = components(spark, EmbeddingDedup(cell_rows=4, sample_rows=1500), vectors)
    expected = brute_force_dedup(vectors)
    assert all(
        row.n_links <= exact[1] for row, exact in zip(actual, expected, strict=True)
    )
    assert (
        sum(row.n_links for row in actual)
        >= 0.98 * sum(exact[1] for exact in expected)
        > 2000
    )
    assert actual[0].measured_recall >= 0.99


def test_hot_cells_chains_and_duplicates_match_brute_force_with_small_tiles(
    spark, tiny_limits
):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=8) + rng.normal(0, 0.2, (200, 8))
    chain = np.pad(
        [[math.cos(n / 4), math.sin(n / 4)] for n in range(20)], ((0, 0), (3, 3))
    )
    vectors = rng.permutation(
        np.vstack(
            (dense_cluster, chain, [dense_cluster[0]] * 100, rng.normal(size=(200, 8)))
        )
    )
    actual = components(spark, EmbeddingDedup(recall=1, block_rows=32), vectors)
    assert [row[:4] for row in actual] == brute_force_dedup(vectors)


def test_large_near_duplicate_cluster_skips_pairwise_tile_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    noise_scales = np.repeat([0.05, 0.3, 9], [2000, 100, 2000])[:, None]
    vectors = rng.normal(size=32) + noise_scales * rng.normal(size=(4100, 32))
    original_tiles = EmbeddingDedup._tiles
    row_counts = []

    def spy_tiles(*args):
        row_counts.append(
            original_tiles(*args).where("id < 2000 AND size(visits) > 0").count()
        )
        return original_tiles(*args)

    monkeypatch.setattr(EmbeddingDedup, "_tiles", spy_tiles)
    actual = components(spark, EmbeddingDedup(recall=1, block_rows=256), vectors)
    assert [row[:4] for row in actual] == brute_force_dedup(vectors) and row_counts == [
        0
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (-1, [1.0, 1.0]),
        (-1, [1.0, 1.0]),
        (-2, [1e300, 1e300]),
        (-3, [1e-300, 1e-300]),
    ]
    rows += [
        (-4, [1.0, 1.0, 0.0]),
        (-5, [2.0]),
        (-6, [3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    expected = [
        (-1, 2, -3),
        (-2, 2, -3),
        (-3, 2, -3),
        (-4, 0, -4),
        (-5, 1, -6),
        (-6, 1, -6),
    ]
    assert_same_rows(
        EmbeddingDedup()
        .components(vectors)
        .select("vec_id", "n_links", "component_id"),
        expected + [(n, 0, n) for n in range(len(invalid_vectors))],
    )
    assert (
        EmbeddingDedup().components(vectors.where("vec_id >= 0")).where("kept").count()
        == 12
    )
    assert EmbeddingDedup().components(vectors.limit(0)).collect() == []


def test_handles_float32_vectors_with_zero_null_and_non_finite_values(spark):
    vectors = [
        [-1.0, 0.0],
        [0.0, 1.0],
        [-math.inf, 1.0],
        [None, None],
        [math.nan, 0.0],
    ] * 2
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    matched_df = EmbeddingDedup().components(df).where("n_links > 0")
    assert_same_rows(
        matched_df.select("vec_id", "component_id"), [(0, 0), (1, 1), (5, 0), (6, 1)]
    )


def test_rejects_threshold_outside_cosine_range():
    with pytest.raises(ValueError, match="must lie"):
        EmbeddingDedup(threshold=2)


def test_components_match_brute_force_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_rows(sample_dir, "embeddings")]
    )
    actual = queries.embedding_components(spark, sample_dir).drop("measured_recall")
    assert_same_rows(actual, brute_force_dedup(vectors))
