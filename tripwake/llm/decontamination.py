"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words (runs of letters, digits and non-ASCII characters), with ASCII
letters lowercased. Each n-gram of `window` words in a question or answer is a pattern; a shorter
text forms a single pattern. The automaton's alphabet is the benchmark vocabulary, so it takes one
step per word. Documents are scanned in a single pass, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tripwake.llm import frames
from tripwake.llm.automaton import Automaton
from tripwake.llm.texts import (
    Texts,
    lengths_to_bounds,
    list_array,
    segment_ids,
    batch_slices,
    concat_ranges,
)
from tripwake.operators.joins import salted_join

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_MATCHES_SCHEMA = f"array<struct<{', '.join(f'{name} long' for name in _SPAN_FIELDS)}>>"
_BATCH_BYTES = 2**20


class _NormalizedWords:
    """Normalised words for a batch of texts, with their byte offsets in the original data."""

    def __init__(self, texts: Texts):
        word_mask = texts.kinds(_WORD_BYTES).view(bool)
        self.starts, self.lengths = texts.runs(word_mask)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.values = Texts(
            texts.lowered().data[word_mask], lengths_to_bounds(self.lengths)
        ).to_arrow()
        self._texts = texts

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted word ranges to per-text span lists with word and code point offsets."""
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        byte_ends = self.starts[ends - 1] + self.lengths[ends - 1]
        offsets = np.stack((self._texts.bounds[rows], self.starts[starts], byte_ends))
        offsets -= np.searchsorted(np.flatnonzero(self._texts.data >> 6 == 2), offsets)
        fields = (
            starts - self.bounds[rows],
            ends - self.bounds[rows],
            *(offsets[1:] - offsets[0]),
        )
        spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
        return list_array(np.searchsorted(rows, np.arange(len(self.bounds))), spans)


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


class _Matcher:
    """Matches the n-grams of benchmark items (`item_id`, `text`) using a single automaton."""

    def __init__(self, items: pa.Table, window: int):
        words = _NormalizedWords(Texts.of(items["text"]))
        encoded = words.values.dictionary_encode()
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        item_idx = segment_ids(lengths_to_bounds(n_windows))
        starts = concat_ranges(words.bounds[:-1], n_windows)
        lengths = np.minimum(n_words, window)[item_idx]
        self._automaton = Automaton(encoded.indices.to_numpy() + 1, starts, lengths)
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        has_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
        self._items_by_state = np.unique(
            (self._automaton.finals << 32 | item_idx)[has_id]
        )

    def scan(self, texts: Texts, known_hits: pa.ListArray) -> dict[str, object]:
        """Return each text's `n_words`, `item_ids` and `hits` (merged with `known_hits`)."""
        words = _NormalizedWords(texts)
        symbols = (
            pc.index_in(words.values, value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        # Add an out-of-vocabulary separator after each text so matches and hits cannot span texts.
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        starts, ends, finals = self._automaton.find(
            np.insert(symbols + 1, words.bounds[1:], 0)
        )
        item_ids = self._items(
            np.searchsorted(padded_bounds, starts, "right") - 1, finals, len(texts)
        )

        offsets = np.repeat(padded_bounds[:-1], known_hits.value_lengths().fill_null(0))
        known_spans = known_hits.flatten()
        starts, ends = _merged(
            np.append(starts, known_spans.field("first_word").to_numpy() + offsets),
            np.append(ends, known_spans.field("end_word").to_numpy() + offsets),
        )
        rows = np.searchsorted(padded_bounds, starts, "right") - 1
        hits = words.spans(starts - rows, ends - rows)
        return {"n_words": np.diff(words.bounds), "hits": hits, "item_ids": item_ids}

    def _items(self, rows: np.ndarray, finals: np.ndarray, n_rows: int) -> pa.ListArray:
        """Return, per row, the IDs of items with a pattern ending in one of its final states."""
        rows, finals = np.divmod(np.unique(rows << 32 | finals), 2**32)
        starts, ends = np.searchsorted(
            self._items_by_state, (finals << 32, (finals + 1) << 32)
        )
        item_idx = (
            self._items_by_state[concat_ranges(starts, ends - starts)] & 0xFFFFFFFF
        )
        rows, item_idx = np.divmod(
            np.unique(np.repeat(rows, ends - starts) << 32 | item_idx), 2**32
        )
        return list_array(
            np.searchsorted(rows, np.arange(n_rows + 1)), self._item_ids.take(item_idx)
        )


@dataclass(frozen=True)
class Decontaminator:
    """Finds n-grams from benchmark questions and answers (`item_text_cols`) in documents.

    Building an automaton takes about 40 times the memory of its input text, so a benchmark larger
    than `automaton_bytes` is sharded. Each additional shard costs one more scan, and their combined
    matches are joined to the documents once.

    A null text has no words, and an item without words has no n-grams. Items with a null ID still
    match but are omitted from `item_ids`; duplicate item IDs are listed once. Texts are never
    truncated. Matching depends only on a row's text, so document IDs may be null or duplicated.
    """

    window: int = 10
    automaton_bytes: int = 2**23
    item_id_col: str = "item_id"
    item_text_cols: tuple[str, ...] = ("text",)
    text_col: str = "text"

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("the window must be at least 1")

    def mark(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Add `n_words`, `n_hit` (matched word count), `item_ids` (sorted strings) and `hits`.

        A hit is a maximal run of matched words. `first_word:end_word` gives its word offsets and
        `start:end` its code point offsets in the original text, both zero-based.
        """
        *earlier_shards, last_shard = self._shards(benchmark_df)
        packed_df = frames.pack(
            docs_df,
            text=frames.utf8(self.text_col),
            known_hits=lit(None).cast(_MATCHES_SCHEMA),
            known_ids=lit(None).cast("array<string>"),
        )
        if earlier_shards:
            packed_df = self._with_known(packed_df, earlier_shards)
        n_hit_sql = (
            "aggregate(hits, 0L, (total, hit) -> total + hit.end_word - hit.first_word)"
        )
        item_ids_sql = "sort_array(array_union(item_ids, coalesce(known_ids, array())))"
        marked_df = self._scan(packed_df, last_shard)
        marked_df = marked_df.withColumns(
            {"n_hit": expr(n_hit_sql), "item_ids": expr(item_ids_sql)}
        )
        return frames.unpack(marked_df, "n_words", "n_hit", "item_ids", "hits")

    def drop_contaminated(
        self, docs_df: DataFrame, benchmark_df: DataFrame
    ) -> DataFrame:
        """Return the documents with no benchmark matches, preserving the input columns."""
        packed_df = frames.pack(docs_df, text=col(self.text_col))
        marked_df = replace(self, text_col="text").mark(packed_df, benchmark_df)
        return frames.unpack(marked_df.where("n_hit = 0"))

    def _shards(self, benchmark_df: DataFrame) -> list[DataFrame]:
        items_df = benchmark_df.select(
            col(self.item_id_col).cast("string").alias("item_id"),
            explode(array(*map(frames.utf8, self.item_text_cols))).alias("text"),
        ).distinct()
        n_bytes = items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        n_shards = math.ceil(n_bytes / self.automaton_bytes)
        shard_id = pmod(xxhash64("item_id", "text"), n_shards)
        return [items_df.where(shard_id == i) for i in range(n_shards)]

    def _with_known(self, packed_df: DataFrame, shards: list[DataFrame]) -> DataFrame:
        """Populate `known_hits` and `known_ids` with each text's matches against `shards`."""
        digest = frames.content_digest("text").alias("digest")
        hit_dfs = []
        for shard_df in shards:
            hits_df = (
                self._scan(packed_df, shard_df)
                .where("size(hits) > 0")
                .select(digest, "hits", "item_ids")
            )
            hit_dfs.append(frames.store(hits_df.distinct(), "hits"))
        hits_by_digest = reduce(DataFrame.union, hit_dfs).groupBy("digest")
        hits_by_digest = hits_by_digest.agg(
            expr("flatten(collect_list(hits)) AS known_hits"),
            expr("flatten(collect_list(item_ids)) AS known_ids"),
        )
        keyed_df = packed_df.select(
            "row", "text", digest, expr("xxhash64(string(row)) AS lot")
        )
        return salted_join(
            keyed_df, frames.store(hits_by_digest, "hits"), ["digest"], salt_by="lot"
        )

    def _scan(self, packed_df: DataFrame, shard_df: DataFrame) -> DataFrame:
        """Scan against one shard, adding `n_words`, `item_ids` and `hits` (merged with known hits)."""
        items, window = shard_df.toArrow(), self.window

        def scan_batches(batches):
            matcher = _Matcher(items, window)
            for text_array, known_hits in batches:
                texts = Texts.of(text_array)
                for batch_slice in batch_slices(texts.bounds, _BATCH_BYTES):
                    yield matcher.scan(texts.part(batch_slice), known_hits[batch_slice])

        schema = f"n_words long, hits {_MATCHES_SCHEMA}, item_ids array<string>"
        match_cols = frames.apply_arrow_udf(scan_batches, schema, "text", "known_hits")
        return packed_df.select("row", "text", "known_ids", match_cols)
