"""Depth-limited suffix sorting, and the anchors that route identical windows to one bucket.

A *window* is the first `width` bytes of a suffix. Its *anchor* is the minimum hash of its byte
n-grams (a minimizer; Roberts et al., 2004). Identical windows share an anchor, as do most adjacent
windows, so a run of them can be shuffled as a single piece of text.
"""

from __future__ import annotations

import numpy as np

from tripwake.llm.texts import HASH_MULTIPLIER, Texts, changes, mix, sliding_uint64

_ANCHOR_BYTES = 16
_WINDOW_BATCH_SIZE = 2**15


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeated windows with an MSD radix sort on the first `width` bytes of each suffix.

    Each pass splits the previous groups on their next digit, which is as many bytes as fit in a
    64-bit key alongside the group id. Singleton groups are dropped. Returns the remaining
    suffixes in sorted order, as indices into `starts`, and their group ids. Each group
    corresponds to one repeated window.
    """
    uint64_at = sliding_uint64(data, ">")
    suffixes = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    depth = 0
    while depth < width and len(suffixes):
        n_bytes = min(width - depth, (64 - int(group_ids[-1]).bit_length()) // 8)
        keys = uint64_at[starts[suffixes] + depth] >> (64 - 8 * n_bytes)
        keys |= group_ids << (8 * n_bytes % 64)
        if np.any(keys[1:] < keys[:-1]):
            order = np.argsort(keys)
            keys, suffixes = keys[order], suffixes[order]
        is_group_start = changes(keys)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes = suffixes[tied]
        group_ids = np.cumsum(is_group_start[tied], dtype=np.uint64) - np.uint64(1)
        depth += n_bytes
    return suffixes, group_ids.astype(np.int64)


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of every complete window in `data`."""
    ngram_size = max(1, min(_ANCHOR_BYTES, width // 3))
    uint64_at = sliding_uint64(data) << (8 * max(0, 8 - ngram_size))
    n_ngrams = len(data) - ngram_size + 1
    tail_offset = max(0, ngram_size - 8)
    min_hashes = mix(
        uint64_at[:n_ngrams] * HASH_MULTIPLIER
        + (uint64_at[tail_offset : tail_offset + n_ngrams] >> 1)
    )
    n_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes


def anchored_runs(
    texts: Texts, start: int, end: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows that begin in `start:end` and fit within one text into runs by anchor.

    Returns each run's start position, window count and anchor.
    """
    end = min(end, len(texts.data) - width + 1)
    split_points = np.union1d(texts.bounds, texts.bounds - width + 1)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(start, end, _WINDOW_BATCH_SIZE):
        batch_end = min(end, batch_start + _WINDOW_BATCH_SIZE)
        window_anchors = _compute_anchors(
            texts.data[batch_start : batch_end + width - 1], width
        )
        is_run_start = changes(window_anchors)
        is_run_start[
            split_points[
                slice(*np.searchsorted(split_points, (batch_start, batch_end)))
            ]
            - batch_start
        ] = True
        run_offsets = np.flatnonzero(is_run_start)
        run_starts.append(batch_start + run_offsets)
        anchors.append(window_anchors[run_offsets])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    in_bounds = (
        run_starts + width
        <= texts.bounds[np.searchsorted(texts.bounds, run_starts, "right")]
    )
    return (
        run_starts[in_bounds],
        np.diff(run_starts, append=end)[in_bounds],
        anchors[in_bounds],
    )


def window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the full contents of each window. `starts` must be in ascending order."""
    uint64_at = sliding_uint64(data[starts[0] : starts[-1] + width])
    hashes = np.zeros(len(starts), np.uint64)
    for depth in range(0, width, 8):
        hashes = mix(
            hashes
            + (uint64_at[starts - starts[0] + depth] << (8 * max(0, depth + 8 - width)))
        )
    return hashes
