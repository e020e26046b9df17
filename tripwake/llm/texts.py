"""Text batches stored in a contiguous byte array for vectorized tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first is always True."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def batch_slices(bounds: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices that group whole segments into batches of about `batch_size` elements."""
    start, n_segments = 0, len(bounds) - 1
    while start < n_segments:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + batch_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts; text `i` has tokens `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts; text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data or b"", np.uint8), bounds).part(
            slice(0, len(column))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def part(self, rows: slice) -> Texts:
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def kinds(self, lookup_table: bytes) -> np.ndarray:
        """Classify each byte using a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), np.uint8)

    def words(self) -> Tokens:
        """Tokenize on ASCII whitespace."""
        return self.tokens((self.data != 32) & (self.data - np.uint8(9) > 4))

    def runs(self, byte_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of maximal runs of one byte class, skipping class 0."""
        is_boundary = np.append(changes(byte_classes), True)
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return starts, boundaries[nonzero_runs + 1] - starts

    def tokens(self, byte_classes: np.ndarray) -> Tokens:
        """Return the `runs` as tokens, each with a 64-bit hash."""
        starts, lengths = self.runs(byte_classes)
        hashes = self._hashes(starts, lengths)
        return Tokens(starts, lengths, hashes, np.searchsorted(starts, self.bounds))

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each token by summing its 8-byte chunks, mixed with their distance from its end."""
        uint64_at = sliding_uint64(self.data)

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = uint64_at[positions] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix(chunks + remaining_bytes.astype(np.uint64) * HASH_MULTIPLIER)

        hashes = hash_chunks(starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_tokens] - 1) // 8
        indices = np.repeat(long_tokens, n_extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        np.add.at(
            hashes,
            indices,
            hash_chunks(starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes


def iter_text_batches(
    columns: Iterable[pa.Array], batch_bytes: int = 2**19
) -> Iterator[Texts]:
    """Yield the texts in order, in batches of about `batch_bytes`, without splitting any text."""
    for column in columns:
        texts = Texts.of(column)
        yield from map(texts.part, batch_slices(texts.bounds, batch_bytes))
