"""Text pieces shuffled to the suffix-sorting tasks, and the duplicate spans found in them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tripwake.llm.suffix_sort import find_repeated_windows
from tripwake.llm.texts import (
    Texts,
    lengths_to_bounds,
    changes,
    segment_ids,
    batch_slices,
    concat_ranges,
)

SLOTS_PER_BUCKET = 256
_WINDOWS_PER_SORT = 2**16


@dataclass(frozen=True)
class Spans:
    """Byte ranges `start:end` within documents."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, sorting the result by document and start."""
        doc_ids, rank = np.unique(self.doc, return_inverse=True)
        # Offsetting each document into its own range lets starts and ends be sorted independently.
        start = np.sort((rank << 32) + self.start)
        end = np.sort((rank << 32) + self.end)
        is_span_start = start > np.append(-1, end)[:-1]
        start = start[is_span_start]
        end = end[np.roll(is_span_start, -1)]
        return Spans(doc_ids[start >> 32], start & 0xFFFFFFFF, end & 0xFFFFFFFF)


@dataclass(frozen=True)
class Pieces:
    """Document substrings: `texts[i]` occurs in `doc[i]` at `n_places[i]` of the `offsets`.

    Pieces containing identical windows share a `slot`. Each bucket owns `SLOTS_PER_BUCKET`
    consecutive slots and sorts only a few of them at a time.
    """

    texts: pa.Array
    doc: np.ndarray
    slot: np.ndarray
    n_places: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> Pieces:
        n_occurrences = self.n_places[indices]
        offsets = self.offsets[
            concat_ranges(lengths_to_bounds(self.n_places)[indices], n_occurrences)
        ]
        return Pieces(
            self.texts.take(indices),
            self.doc[indices],
            self.slot[indices],
            n_occurrences,
            offsets,
        )

    @property
    def n_bytes(self) -> int:
        return self.texts.nbytes + self.offsets.nbytes

    def parcels(self, bounds: np.ndarray) -> Iterator[bytes]:
        """Serialize each consecutive group of pieces into one compressed payload.

        Pieces overlap, so they dominate the shuffle size. This format is about twice as
        compact as shuffling them as Spark rows.
        """
        texts = Texts.of(self.texts)
        offset_bounds = lengths_to_bounds(self.n_places)
        fields = np.stack((self.doc, self.slot, self.n_places, np.diff(texts.bounds)))
        compress = zstandard.ZstdCompressor(level=5).compress
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            offsets = self.offsets[offset_bounds[start] : offset_bounds[end]]
            metadata = np.concatenate(
                ([end - start], fields[:, start:end].ravel(), offsets)
            )
            # Byte-transposed, the integers are mostly long runs of zeros, which compress well.
            header = compress(metadata.view(np.uint8).reshape(-1, 8).T.tobytes())
            body = compress(texts.data[texts.bounds[start] : texts.bounds[end]])
            yield len(header).to_bytes(4) + header + body

    @classmethod
    def from_parcels(cls, payloads: Iterator[bytes]) -> Iterator[Pieces]:
        decompress = zstandard.ZstdDecompressor().decompress
        for payload in payloads:
            body_start = 4 + int.from_bytes(payload[:4])
            header = np.frombuffer(decompress(payload[4:body_start]), np.uint8)
            metadata = np.frombuffer(header.reshape(8, -1).T.tobytes(), np.int64)
            fields = metadata[1 : 1 + 4 * metadata[0]]
            offsets = metadata[1 + 4 * metadata[0] :]
            doc_ids, slots, n_occurrences, lengths = fields.reshape(4, -1)
            texts = Texts(
                np.frombuffer(decompress(payload[body_start:]), np.uint8),
                lengths_to_bounds(lengths),
            )
            yield cls(texts.to_arrow(), doc_ids, slots, n_occurrences, offsets)

    @classmethod
    def joined(cls, parts: Sequence[Pieces]) -> Pieces:
        fields = zip(
            *((part.doc, part.slot, part.n_places, part.offsets) for part in parts)
        )
        return cls(
            pa.concat_arrays([part.texts for part in parts]),
            *map(np.concatenate, fields),
        )

    def repeats(self, width: int) -> Spans:
        """Find runs of windows that also occur in a document with a lower id.

        The returned spans are relative to their piece, and `doc` holds the piece index.
        """
        n_windows = np.diff(Texts.of(self.texts).bounds) - width + 1
        local_slots = self.slot % SLOTS_PER_BUCKET
        slot_order = np.argsort(local_slots.astype(np.uint8), kind="stable")
        slot_bounds = lengths_to_bounds(np.bincount(local_slots))
        span_batches = []
        for slot_range in batch_slices(
            lengths_to_bounds(n_windows[slot_order])[slot_bounds], _WINDOWS_PER_SORT
        ):
            rows = slot_order[
                slot_bounds[slot_range.start] : slot_bounds[slot_range.stop]
            ]
            texts = Texts.of(self.texts.take(rows))
            starts = concat_ranges(texts.bounds[:-1], n_windows[rows])
            window_to_row = segment_ids(lengths_to_bounds(n_windows[rows]))

            suffixes, group_ids = find_repeated_windows(texts.data, starts, width)
            doc_ids = self.doc[rows[window_to_row[suffixes]]]
            min_doc_ids = np.minimum.reduceat(
                doc_ids, np.flatnonzero(changes(group_ids))
            )
            duplicates = np.sort(suffixes[doc_ids > min_doc_ids[group_ids]])

            is_run_start = changes(duplicates - np.arange(len(duplicates))) | changes(
                window_to_row[duplicates]
            )
            first = duplicates[is_run_start]
            last = duplicates[np.roll(is_run_start, -1)]
            piece_starts = texts.bounds[window_to_row[first]]
            start = starts[first] - piece_starts
            end = starts[last] - piece_starts + width
            span_batches.append((rows[window_to_row[first]], start, end))
        return Spans(*map(np.concatenate, zip(*span_batches)))

    def in_documents(self, spans: Spans) -> Spans:
        """Convert piece-relative spans to document spans, one per occurrence of the piece."""
        n_occurrences = self.n_places[spans.doc]
        offsets = self.offsets[
            concat_ranges(lengths_to_bounds(self.n_places)[spans.doc], n_occurrences)
        ]
        span_indices = np.repeat(np.arange(len(n_occurrences)), n_occurrences)
        start = offsets + spans.start[span_indices]
        end = offsets + spans.end[span_indices]
        return Spans(self.doc[spans.doc[span_indices]], start, end)

    def without_whole(self, spans: Spans) -> Pieces:
        """Drop pieces that are fully covered by a single span."""
        lengths = np.diff(Texts.of(self.texts).bounds)
        keep_mask = np.ones(len(lengths), bool)
        keep_mask[spans.doc[spans.end - spans.start == lengths[spans.doc]]] = False
        return self.take(np.flatnonzero(keep_mask))
