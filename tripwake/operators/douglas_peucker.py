"""Douglas-Peucker simplification within one task, for many short polylines or part of a long one."""

from __future__ import annotations

import numpy as np

from tripwake.session import register_module_by_value

register_module_by_value(__name__)

# Distances within this tolerance of the maximum are ties, resolved by taking the earliest point.
TIE_TOLERANCE = 1e-6


def _segment_distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each point's distance to its segment from `a` to `b`. Points are complex numbers."""
    segment, offset = b - a, points - a
    length_sq = segment.real * segment.real + segment.imag * segment.imag
    projection = (offset.real * segment.real + offset.imag * segment.imag) / np.where(
        length_sq > 0, length_sq, 1
    )
    return np.abs(offset - np.clip(projection, 0, 1) * segment)


def compute_keep_mask(
    points: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep in a batch of concatenated polylines.

    Each iteration processes all pending segments at once.
    """
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    keep_mask = np.zeros(len(points), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        n_interior = last - first - 1
        offsets = np.cumsum(n_interior) - n_interior
        a = np.repeat(first, n_interior)
        b = np.repeat(last, n_interior)
        interior_idx = a + 1 + np.arange(len(a)) - np.repeat(offsets, n_interior)
        distances = _segment_distances(points[interior_idx], points[a], points[b])

        max_distances = np.maximum.reduceat(distances, offsets)
        is_farthest = distances >= np.repeat(max_distances, n_interior) - TIE_TOLERANCE
        needs_split = max_distances > tolerance
        split_idx = np.minimum.reduceat(
            np.where(is_farthest, interior_idx, len(points)), offsets
        )[needs_split]
        keep_mask[split_idx] = True
        first = np.append(first[needs_split], split_idx)
        last = np.append(split_idx, last[needs_split])
    return keep_mask


def _turns_left(a: complex, b: complex, c: complex) -> bool:
    return ((b - a).conjugate() * (c - a)).imag > 0


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the convex hull vertices, which include a farthest point from any given segment."""
    sorted_points = np.unique(points).tolist()
    vertices = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for point in sweep:
            while len(chain) > 1 and not _turns_left(*chain[-2:], point):
                chain.pop()
            chain.append(point)
        vertices += chain
    return np.unique(vertices)


class ChunkRange:
    """A range of consecutive polyline chunks of `size` points each.

    `hulls` holds the convex hull of every chunk, while `chunks` holds the points of only the loaded
    ones. Chunk and point indices are zero-based, relative to the first chunk.
    """

    def __init__(
        self, size: int, hulls: list[np.ndarray], chunks: dict[int, np.ndarray]
    ):
        self._size, self._chunks = size, chunks
        self._corners = np.concatenate(hulls)
        self._bounds = np.cumsum([0, *map(len, hulls)])

    def settle(
        self, first: int, last: int, tolerance: float
    ) -> tuple[list[int], list[tuple]]:
        """Simplify the polyline between two retained points, as far as the loaded chunks allow.

        Return the indices of the points to keep and the unresolved segments, each as
        (first point, last point, missing chunk).
        """
        keep_indices = []
        unresolved = []
        stack = [(first, last)]
        while stack:
            first, last = stack.pop()
            if last - first <= self._size:
                points = np.concatenate(self._ends(first, last))
                interior_mask = compute_keep_mask(
                    points, np.array([len(points)]), tolerance
                )[1:-1]
                keep_indices += (first + 1 + np.flatnonzero(interior_mask)).tolist()
                continue
            split_idx, missing_chunk = self._farthest(first, last, tolerance)
            if missing_chunk is not None:
                unresolved.append((first, last, missing_chunk))
            elif split_idx is not None:
                keep_indices.append(split_idx)
                stack += (first, split_idx), (split_idx, last)
        return keep_indices, unresolved

    def _ends(self, first: int, last: int) -> list[np.ndarray]:
        """Return the points from `first` to `last` inclusive, skipping any intermediate chunks."""
        (first_chunk, start), (last_chunk, end) = divmod(first, self._size), divmod(
            last, self._size
        )
        if first_chunk == last_chunk:
            return [self._chunks[first_chunk][start : end + 1]]
        return [self._chunks[first_chunk][start:], self._chunks[last_chunk][: end + 1]]

    def _farthest(
        self, first: int, last: int, tolerance: float
    ) -> tuple[int | None, int | None]:
        """Find the split point, which is the point farthest from the segment.

        Return (point index, None), or (None, chunk index) if the point's chunk is not loaded, or
        (None, None) if all points are within `tolerance`.
        """
        head, tail = self._ends(first, last)
        hull_slice = slice(*self._bounds[[first // self._size + 1, last // self._size]])
        a = head[0]
        b = tail[-1]
        head = head[1:]
        tail = tail[:-1]
        distances = _segment_distances(
            np.concatenate((head, self._corners[hull_slice], tail)), a, b
        )
        if (max_distance := distances.max()) <= tolerance:
            return None, None
        farthest_idx = int(np.argmax(distances >= max_distance - TIE_TOLERANCE))
        if farthest_idx < len(head):
            return first + 1 + farthest_idx, None
        if farthest_idx >= len(distances) - len(tail):
            return last - len(distances) + farthest_idx, None
        chunk_idx = (
            int(
                np.searchsorted(
                    self._bounds, hull_slice.start + farthest_idx - len(head), "right"
                )
            )
            - 1
        )
        if chunk_idx not in self._chunks:
            return None, chunk_idx
        is_farthest = (
            _segment_distances(self._chunks[chunk_idx], a, b)
            >= max_distance - TIE_TOLERANCE
        )
        return chunk_idx * self._size + int(np.argmax(is_farthest)), None
