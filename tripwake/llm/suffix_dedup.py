"""Exact substring deduplication across documents, using depth-limited suffix sorting.

1. Map tasks split the texts into pieces by anchor (minimizer) and partition them into buckets.
   The first `width` bytes of every suffix in the corpus go to exactly one bucket.
2. Each bucket radix-sorts its suffixes on those bytes. Groups that remain tied are duplicate
   windows, which are marked for removal in every document but the one with the lowest id.
3. The marked windows are merged into spans per document and removed.

Two measures limit bucket skew. Identical pieces are deduplicated map-side, so a passage shared by
a third of the documents is shuffled once per block. And the windows of a frequent anchor, such as
those around a common line, are partitioned individually by a hash of all their bytes.

Pieces are shuffled as compressed payloads (the `parcel` column). When there are so many buckets
that a block's payloads would be tiny, the shuffle runs in several passes, each partitioning on one
more digit of the bucket id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from tripwake.llm import frames
from tripwake.llm.suffix_pieces import SLOTS_PER_BUCKET, Pieces, Spans
from tripwake.llm.suffix_sort import anchored_runs, window_hashes
from tripwake.llm.texts import (
    Texts,
    lengths_to_bounds,
    changes,
    list_array,
    mix,
    segment_ids,
    batch_slices,
    concat_ranges,
)

# A row holds either serialized pieces for a bucket or a document span packed as start << 32 | end.
_SHUFFLE_SCHEMA = "bucket int, parcel binary, id long, span long"
_MAX_FREQUENT_ANCHORS = 2**20
_BUCKETS_PER_TASK = 4
_PIECE_BATCH_SIZE = 2**18
_BATCH_BYTES = 2**17


@dataclass(frozen=True)
class SuffixDedup:
    """Removes every `width`-byte substring that also occurs in a document with a lower id.

    Texts are compared as UTF-8 bytes without truncation, and null is treated as empty. Matches
    never cross document boundaries and are evaluated on the original input. Repeats within a
    single document are kept. Ids must be integers. Rows with a null id are dropped, and rows that
    share an id are deduplicated, keeping the text that sorts last.

    The tuning options affect the execution plan, never the result. A map task processes
    `block_bytes` of text at a time and a bucket receives the suffixes of about `bucket_bytes`; each
    needs roughly 12 times that in memory. `sample_share` is the fraction of documents sampled to
    find frequent anchors. `fan_out` is the maximum number of ways one shuffle pass splits its input.
    """

    width: int = 50
    block_bytes: int = 2**22
    bucket_bytes: int = 2**24
    sample_share: float = 0.02
    fan_out: int = 4096
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if self.width < 1 or self.fan_out < 2:
            raise ValueError("the width must be at least 1 and the fan-out at least 2")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add `removed` (merged, zero-based byte spans) and `kept_bytes` (the remaining bytes)."""
        marked_df = self._cut(docs, whole_characters=False)
        return frames.unpack(marked_df, "removed", "kept_bytes")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans and drop any documents this leaves with only whitespace.

        A partially covered character is removed entirely, so texts remain valid UTF-8.
        Documents without duplicates are returned unchanged.
        """
        marked_df = self._cut(docs, whole_characters=True)
        is_unchanged = size("removed") == 0
        remaining_text = col("kept_bytes").cast("string")
        text = when(is_unchanged, col("row")[self.text_col]).otherwise(remaining_text)
        row = col("row").withField(f"`{self.text_col}`", text)
        return frames.unpack(
            marked_df.where(is_unchanged | remaining_text.rlike(r"\S")).withColumn(
                "row", row
            )
        )

    def _cut(self, docs: DataFrame, whole_characters: bool) -> DataFrame:
        docs = frames.deduplicate_by_id(docs, self.id_col, self.text_col)
        packed_df = frames.pack(docs, id=col(self.id_col).cast("long"))
        text = frames.utf8(col("row")[self.text_col])
        spans_df = frames.store(
            self._removed(packed_df.select("id", text.alias("text"))), "removed"
        )

        def remove_spans_udf(batches):
            for texts, spans in batches:
                rows = zip(texts.to_pylist(), spans.to_pylist())
                remaining = [
                    _remove_spans(*row, whole_characters) if row[1] else None
                    for row in rows
                ]
                yield {"rest": pa.array(remaining, pa.binary())}

        affected_text = when(col("removed").isNotNull(), text)
        return (
            packed_df.join(spans_df, "id", "left")
            .select(
                "*",
                frames.apply_arrow_udf(
                    remove_spans_udf, "rest binary", affected_text, "removed"
                ),
            )
            .withColumn("kept_bytes", coalesce("rest", text))
            .withColumn("removed", coalesce("removed", array()))
        )

    def _removed(self, texts_df: DataFrame) -> DataFrame:
        """Return the `id` and `removed` spans of each document that contains duplicates."""
        n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        min_buckets = _BUCKETS_PER_TASK * frames.get_shuffle_partitions(texts_df)
        n_buckets = max(min_buckets, math.ceil(n_bytes / self.bucket_bytes))
        frequent_anchors = self._frequent_anchors(texts_df, n_bytes / n_buckets / 2)
        n_passes = math.ceil(math.log(n_buckets, self.fan_out))
        base = math.ceil(n_buckets ** (1 / n_passes))
        stride, *remaining_strides = (
            base**power for power in reversed(range(n_passes))
        )
        partitioner = _WindowPartitioner(
            self.width, self.block_bytes, n_buckets, stride, frequent_anchors
        )
        max_bytes = 6 * self.bucket_bytes
        n_tasks = math.ceil(n_buckets / _BUCKETS_PER_TASK)

        def group_by_bucket(df: DataFrame) -> GroupedData:
            return df.repartitionById(n_tasks, "bucket").groupBy("bucket")

        # Map-side deduplication depends on row order, so sort to make it deterministic: a task
        # retried after an executor is lost then emits exactly the same output.
        bucketed_df = texts_df.sortWithinPartitions("id").mapInArrow(
            partitioner.deal, _SHUFFLE_SCHEMA
        )
        for stride in remaining_strides:
            bucketed_df = group_by_bucket(bucketed_df).applyInArrow(
                _make_forwarder(stride, max_bytes), _SHUFFLE_SCHEMA
            )
        schema = "removed array<struct<start long, end long>>"
        return (
            group_by_bucket(bucketed_df)
            .applyInArrow(
                _make_bucket_sorter(self.width, max_bytes), "id long, span long"
            )
            .groupBy("id")
            .agg(collect_list("span").alias("spans"))
            .select("id", frames.apply_arrow_udf(_merge_spans, schema, "spans"))
        )

    def _frequent_anchors(self, texts_df: DataFrame, max_windows: float) -> np.ndarray:
        """Return the anchors with more than `max_windows` windows, estimated from a sample."""
        width, block_bytes = self.width, self.block_bytes

        def count_windows(batches):
            for batch in batches:
                for _, n_windows, anchors in _iter_run_blocks(
                    Texts.of(batch["text"]), width, block_bytes
                ):
                    values, inverse = np.unique(
                        anchors.view(np.int64), return_inverse=True
                    )
                    counts = pa.record_batch(
                        {"anchor": values, "n": np.bincount(inverse, n_windows)}
                    )
                    yield counts.filter(np.bincount(inverse) > 1)

        frequent_df = (
            texts_df.where(pmod(xxhash64("id"), 2**20) < self.sample_share * 2**20)
            .mapInArrow(count_windows, "anchor long, n double")
            .groupBy("anchor")
            .agg(F.sum("n").alias("n"))
            .where(col("n") > max_windows * self.sample_share)
            .orderBy(desc("n"), "anchor")
            .limit(_MAX_FREQUENT_ANCHORS)
        )
        return frequent_df.toArrow()["anchor"].to_numpy().view(np.uint64)


def _iter_run_blocks(
    texts: Texts, width: int, block_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield anchored runs one block at a time. A long text may span several blocks."""
    n_blocks = max(1, round(len(texts.data) / block_bytes))
    for start, end in pairwise(
        np.linspace(0, len(texts.data), n_blocks + 1, dtype=int)
    ):
        runs = anchored_runs(texts, start, end, width)
        if len(runs[0]):
            yield runs


@dataclass(frozen=True)
class _WindowPartitioner:
    """Map-side partitioner. A window's final bucket depends only on its bytes."""

    width: int
    block_bytes: int
    n_buckets: int
    stride: int
    frequent: np.ndarray

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = self.width
        for batch in batches:
            ids = batch["id"].to_numpy()
            texts = Texts.of(batch["text"])
            for starts, n_windows, anchors in _iter_run_blocks(
                texts, width, self.block_bytes
            ):
                runs = _Runs(ids, texts, starts, n_windows + width - 1)
                is_frequent = np.isin(anchors, self.frequent)
                yield self._span_rows(runs.repeats())
                yield self._parcel_rows(runs, runs.is_first & ~is_frequent, anchors)

                skewed_runs = np.flatnonzero(runs.is_first & is_frequent)
                for chunk in batch_slices(
                    lengths_to_bounds(n_windows[skewed_runs]), _PIECE_BATCH_SIZE
                ):
                    window_starts = concat_ranges(
                        starts[skewed_runs[chunk]], n_windows[skewed_runs[chunk]]
                    )
                    windows = _Runs(
                        ids, texts, window_starts, np.full(len(window_starts), width)
                    )
                    partition_keys = window_hashes(texts.data, window_starts, width)
                    yield self._span_rows(windows.repeats())
                    yield self._parcel_rows(windows, windows.is_first, partition_keys)

    def _parcel_rows(
        self, runs: _Runs, mask: np.ndarray, partition_keys: np.ndarray
    ) -> pa.RecordBatch:
        run_indices = np.flatnonzero(mask)
        run_indices = run_indices[np.argsort(runs.piece[run_indices], kind="stable")]
        group_starts = np.flatnonzero(changes(runs.piece[run_indices]))
        first_runs = run_indices[group_starts]
        slots = (
            mix(partition_keys[first_runs])
            % np.uint64(self.n_buckets * SLOTS_PER_BUCKET)
        ).astype(np.int64)
        n_occurrences = np.diff(group_starts, append=len(run_indices))
        offsets = runs.offset[run_indices]
        texts = runs.pieces.take(runs.piece[first_runs])
        pieces = Pieces(texts, runs.doc[first_runs], slots, n_occurrences, offsets)
        return _pack_pieces(pieces, self.stride, lot=int(mix(partition_keys[:1])[0]))

    def _span_rows(self, spans: Spans) -> pa.RecordBatch:
        """Build shuffle rows for known duplicate spans, which can pass through any bucket."""
        bucket = mix(spans.doc.view(np.uint64)) % np.uint64(self.n_buckets)
        routing_columns = {
            "bucket": bucket.astype(np.int32),
            "parcel": pa.nulls(len(bucket), pa.binary()),
        }
        return pa.record_batch(routing_columns | _span_columns(spans))


class _Runs:
    """Dictionary-encoded substrings of a batch's texts; `piece` indexes the distinct `pieces`."""

    def __init__(
        self, ids: np.ndarray, texts: Texts, starts: np.ndarray, lengths: np.ndarray
    ):
        bounds = lengths_to_bounds(lengths)
        data = np.empty(bounds[-1], np.uint8)
        for chunk in batch_slices(bounds, _BATCH_BYTES):
            positions = concat_ranges(starts[chunk], lengths[chunk])
            data[bounds[chunk.start] : bounds[chunk.stop]] = texts.data.take(positions)
        encoded = Texts(data, bounds).to_arrow().dictionary_encode()
        self.piece = encoded.indices.to_numpy()
        self.pieces = encoded.dictionary

        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        self.doc = ids[rows]
        self.offset = starts - texts.bounds[rows]
        self.lengths = lengths
        min_doc_ids = np.full(len(self.pieces), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, self.piece, self.doc)
        self.is_first = self.doc == min_doc_ids[self.piece]

    def repeats(self) -> Spans:
        """Return the merged spans of runs that also occur in a document with a lower id."""
        is_duplicate = ~self.is_first
        offset = self.offset[is_duplicate]
        return Spans(
            self.doc[is_duplicate], offset, offset + self.lengths[is_duplicate]
        ).merged()


def _span_columns(spans: Spans) -> dict[str, np.ndarray]:
    return {"id": spans.doc, "span": spans.start << 32 | spans.end}


def _pack_pieces(pieces: Pieces, stride: int, lot: int) -> pa.RecordBatch:
    """Build one payload per range of `stride` buckets, routed to offset `lot % stride` in it."""
    bucket = pieces.slot // (SLOTS_PER_BUCKET * stride) * stride + lot % stride
    order = np.argsort(bucket, kind="stable")
    group_starts = np.flatnonzero(changes(bucket[order]))
    payloads = pa.array(
        pieces.take(order).parcels(np.append(group_starts, len(order))), pa.binary()
    )
    buckets = bucket[order[group_starts]].astype(np.int32)
    nulls = pa.nulls(len(group_starts), pa.int64())
    return pa.record_batch(dict(bucket=buckets, parcel=payloads, id=nulls, span=nulls))


def _unpack_pieces(batch: pa.RecordBatch) -> Iterator[Pieces]:
    return Pieces.from_parcels(
        payload.as_py() for payload in batch["parcel"].drop_null()
    )


def _make_forwarder(stride: int, max_bytes: int):
    """Build an intermediate shuffle pass that routes pieces by the next digit of their bucket id."""

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            current_bucket = batch["bucket"][0].as_py()
            yield batch.filter(batch["parcel"].is_null())
            for pieces in _unpack_pieces(batch):
                if n_bytes > max_bytes:
                    yield _pack_pieces(Pieces.joined(buffer), stride, current_bucket)
                    buffer, n_bytes = [], 0
                buffer.append(pieces)
                n_bytes += pieces.n_bytes
        if buffer:
            yield _pack_pieces(Pieces.joined(buffer), stride, current_bucket)

    return forward


def _make_bucket_sorter(width: int, max_bytes: int):
    """Build the reducer. A bucket over its memory budget is sorted early to drop duplicates."""

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes, buffer_limit = [], 0, max_bytes
        for batch in batches:
            yield batch.select(["id", "span"]).drop_null()
            for pieces in _unpack_pieces(batch):
                buffer.append(pieces)
                n_bytes += pieces.n_bytes
                if n_bytes > buffer_limit:
                    pieces = Pieces.joined(buffer)
                    duplicate_spans = pieces.repeats(width)
                    yield pa.record_batch(
                        _span_columns(pieces.in_documents(duplicate_spans))
                    )
                    buffer = [pieces.without_whole(duplicate_spans)]
                    n_bytes = buffer[0].n_bytes
                    buffer_limit = max(buffer_limit, 2 * n_bytes)
        if buffer:
            pieces, buffer = Pieces.joined(buffer), []
            removed_spans = pieces.in_documents(pieces.repeats(width)).merged()
            yield pa.record_batch(_span_columns(removed_spans))

    return sort_bucket


def _merge_spans(columns: Iterator[pa.Array]) -> Iterator[dict]:
    for column in columns:
        packed = column.flatten().to_numpy()
        rows = segment_ids(lengths_to_bounds(column.value_lengths().to_numpy()))
        spans = Spans(rows, packed >> 32, packed & 0xFFFFFFFF).merged()
        values = pa.StructArray.from_arrays([spans.start, spans.end], ["start", "end"])
        yield {
            "removed": list_array(
                np.searchsorted(spans.doc, range(len(column) + 1)), values
            )
        }


def _remove_spans(text: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    parts = [text[start:end] for start, end in zip(starts, ends)]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return b"".join(parts)
