"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook, and each pair of codewords identifies a grid cell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LLOYD_STEPS = 12
_ROW_BATCH_SIZE = 2048


def unit_vectors(
    column: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """L2-normalize finite, non-zero vectors as float64, then pad or truncate them to `dim`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=dim or 2)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each point's constant squared norm."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, 1 + len(points) // _ROW_BATCH_SIZE)
    return np.concatenate(
        [_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )


def _train_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ seeding, so a dense cluster gets one codeword instead of many."""
    codebook = np.empty((size, points.shape[1]))
    sq_norms = np.square(points).sum(axis=1)
    min_sq_dist = np.full(len(points), 4.0)
    for codeword in codebook:
        cum_weights = np.cumsum(min_sq_dist.clip(1e-12))
        codeword[:] = points[
            np.searchsorted(cum_weights, rng.random() * cum_weights[-1])
        ]
        min_sq_dist = np.minimum(
            min_sq_dist, sq_norms - 2 * (points @ codeword) + codeword @ codeword
        )
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_codewords(points, codebook)
        counts = np.bincount(assignments, minlength=size)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, coords, size) for coords in points.T]
        )
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """An index where cell `i * side + j` pairs codewords `first[i]` and `second[j]`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, codebook_size: int, rng: np.random.Generator
    ) -> MultiIndex:
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_train_codebook(half, codebook_size, rng) for half in halves))

    @property
    def side(self) -> int:
        return len(self.first)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return self.traverse(vectors, 1)[:, 0]

    def traverse(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return each vector's nearest cells, nearest first, using the multi-sequence algorithm."""
        batches = np.array_split(vectors, 1 + len(vectors) // _ROW_BATCH_SIZE)
        return np.concatenate([self._traverse(batch, n_cells) for batch in batches])

    def _traverse(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Run the multi-sequence algorithm on one batch of vectors.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The frontier holds each row's next cell, and every step visits the nearest of them.
        """
        depth = min(self.side, n_cells)
        orders, distances = [], []
        for half, codebook in zip(
            np.array_split(vectors, 2, axis=1), (self.first, self.second)
        ):
            codeword_dist = _distances(half, codebook)
            orders.append(np.argsort(codeword_dist, axis=1, kind="stable")[:, :depth])
            distances.append(np.take_along_axis(codeword_dist, orders[-1], axis=1))
        row_dist = distances[0]
        col_dist = np.pad(distances[1], ((0, 0), (0, 1)), constant_values=np.inf)

        vector_ids = np.arange(len(vectors))
        frontier = row_dist + col_dist[:, :1]
        next_column = np.zeros(row_dist.shape, np.int64)
        visited = np.empty((len(vectors), n_cells), np.int64)
        for step in range(n_cells):
            row = frontier.argmin(axis=1)
            column = next_column[vector_ids, row]
            visited[:, step] = (
                orders[0][vector_ids, row] * self.side + orders[1][vector_ids, column]
            )
            next_column[vector_ids, row] = column + 1
            frontier[vector_ids, row] = (
                row_dist[vector_ids, row] + col_dist[vector_ids, column + 1]
            )
        return visited

    def cells_for_recall(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return the minimum number of cells to probe per query to achieve `recall`.

        Each row of `neighbours` is (query index, cell, number of the query's neighbours in it).
        """
        n_cells = 1
        while (curve := self.recall_curve(queries, neighbours, n_cells))[-1] < recall:
            n_cells = min(4 * n_cells, self.side**2)
        return int(np.searchsorted(curve, recall)) + 1

    def recall_curve(
        self, queries: np.ndarray, neighbours: np.ndarray, n_cells: int
    ) -> np.ndarray:
        """Return recall after probing 1 to `n_cells` cells, or ones if there are no neighbours."""
        if not len(neighbours):
            return np.ones(n_cells)
        visited = self.traverse(queries, n_cells)
        hits = np.zeros(n_cells, np.int64)
        for batch in np.array_split(neighbours, 1 + len(neighbours) // _ROW_BATCH_SIZE):
            query, cell, count = batch.T
            hits += count @ (visited[query] == cell[:, None])
        return np.cumsum(hits) / neighbours[:, 2].sum()


@dataclass(frozen=True)
class ShardLayout:
    """Maps grid cells to addresses, where `address // width` is the shard id.

    Each cell has three addresses: one in its row, one in its column, and one for its core. Each
    row, column and row of cores is split into `parts` shards.
    """

    side: int
    parts: int

    @property
    def width(self) -> int:
        return -(-self.side // self.parts)

    def _address(self, line: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return line * self.parts * self.width + offset

    def in_row(self, cells: np.ndarray) -> np.ndarray:
        return self._address(cells // self.side, cells % self.side)

    def in_column(self, cells: np.ndarray) -> np.ndarray:
        return self._address(self.side + cells % self.side, cells // self.side)

    def of_core(self, cells: np.ndarray) -> np.ndarray:
        return self._address(2 * self.side + cells // self.side, cells % self.side)

    def in_few_lines(self, cells: np.ndarray, probe_mask: np.ndarray) -> np.ndarray:
        """Pick each cell's row or column address by which shard has more of the vector's probes."""
        candidates = (self.in_row(cells), self.in_column(cells))
        counts = []
        vector_ids = np.arange(len(cells))[:, None]
        for addresses in candidates:
            shard_vector_keys = (addresses // self.width * len(cells) + vector_ids)[
                probe_mask
            ]
            _, inverse, sizes = np.unique(
                shard_vector_keys, return_inverse=True, return_counts=True
            )
            counts.append(sizes[inverse])
        use_row = np.ones_like(probe_mask)
        use_row[probe_mask] = counts[0] >= counts[1]
        return np.where(use_row, *candidates)
