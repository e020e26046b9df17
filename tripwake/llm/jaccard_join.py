"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Exact duplicates are merged, so each distinct text enters the join once.
2. The ids of the distinct texts are shuffled on their MinHash band hashes. Texts that share a
   bucket are candidates. Oversized buckets are split without losing any links; see `crowds`.
3. Each candidate is assigned to a *group* (`home`) keyed by the minimum id in its buckets, so
   near-duplicates usually share a group. A group is one *block*, or several if it is large.
4. A text is replicated to one *tile* per block of the groups it shares a bucket with. Each pair
   is therefore compared in exactly one tile, however many bands it shares, and is verified there on
   its full n-gram sets. Candidate pairs are never materialized, and no bucket is truncated.

Texts in a large group are first compared with the group's consensus n-gram set. Jaccard distance is
a metric, so those within half the maximum distance of it, the *core*, are all linked to each other.
Tiles within a core are skipped, which keeps the cost linear for large groups of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    when,
)

from tripwake.llm import frames
from tripwake.llm.crowds import PrefixFilter
from tripwake.llm.links import (
    TILE_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    assign_duplicate_clusters,
    summarise_cliques,
    summarise_tile,
)
from tripwake.llm.minhash import (
    LshBanding,
    majority_ngrams,
    jaccard_matrix,
    jaccard_with,
    ngram_hashes,
)
from tripwake.llm.texts import Texts, iter_text_batches, list_array
from tripwake.operators.joins import lookup_join
from tripwake.storage.scratch import cached

_MAX_BLOCK_TEXTS = 1024
_MIN_BLOCK_TEXTS = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    `recall`, and more similar pairs with higher probability. A block holds up to about
    `block_ngrams` n-grams, and a bucket with more than `crowd_texts` texts is considered oversized.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than `ngram` words
    is a single n-gram; a null or blank text has none and is never linked. Texts are never
    truncated. Ids must be integers. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the text that sorts last.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_ngrams: int = 400_000
    crowd_texts: int = 1024
    id_col: str = "doc_id"
    text_col: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, `class_id` (its cluster's minimum id), `n_links`, `kept`."""
        return self._classes(
            frames.deduplicate_by_id(docs, self.id_col, self.text_col)
        ).select(
            col("id").alias(self.id_col),
            col("root").alias("class_id"),
            "n_links",
            expr("id = root AS kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each cluster, preserving all its columns."""
        docs = frames.deduplicate_by_id(docs, self.id_col, self.text_col)
        duplicates = frames.store(
            self._classes(docs).where("id != root").select("id"), "dropped"
        )
        packed = frames.pack(docs, id=col(self.id_col).cast("long"))
        return frames.unpack(
            frames.join_materialized(packed, duplicates, ["id"], "left_anti")
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between distinct texts and the mapping from documents to texts.

        A text is identified by its minimum document id. The links have `left_id`, `right_id` and
        `jaccard`; the mapping has every document's id and its `text_id`.
        """
        docs = frames.deduplicate_by_id(docs, self.id_col, self.text_col)
        members, items, candidates = self._candidates(docs)
        tiles = _tiles(self._in_blocks(candidates))
        verify = partial(_verify_candidates, ngram=self.ngram, threshold=self.threshold)

        def find_links(tile):
            left, right, similarity = verify(tile)
            ids = np.sort(tile["id"].to_numpy()[np.stack((left, right))], axis=0)
            return pa.table(
                {"left_id": ids[0], "right_id": ids[1], "jaccard": similarity}
            )

        text_ids = items.where("copies > 1").selectExpr("digest", "id AS text_id")
        membership = lookup_join(members, text_ids, ["digest"], salt_by="id").select(
            col("id").alias(self.id_col), coalesce("text_id", "id").alias("text_id")
        )
        schema = "left_id long, right_id long, jaccard double"
        return tiles.groupBy("low", "high").applyInArrow(find_links, schema), membership

    def _classes(self, docs: DataFrame) -> DataFrame:
        members, items, candidates = self._candidates(docs)
        placed = self._in_blocks(candidates)
        if has_large_groups := not placed.where("n_blocks > 1").isEmpty():
            placed = self._in_blocks(self._with_cores(placed))
        verify = partial(_verify_candidates, ngram=self.ngram, threshold=self.threshold)
        summaries = (
            _tiles(placed)
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: summarise_tile(tile, *verify(tile)[:2]),
                TILE_SUMMARY_SCHEMA,
            )
        )
        if has_large_groups:
            cores = placed.where("core").selectExpr("id", "copies", "home AS clique")
            summaries = summaries.union(summarise_cliques(cores))
        return assign_duplicate_clusters(members, items, summaries)

    def _candidates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all document signatures, the distinct texts, and the texts that share a bucket."""
        texts = docs.select(
            col(self.id_col).cast("long").alias("id"),
            frames.utf8(self.text_col).alias("text"),
        )
        members = frames.store(self._signatures(texts), "signatures")
        items = deduplicate_by_digest(members, "n_ngrams", "bands")
        return (
            members,
            items,
            self._with_crowds_split(self._sharing_buckets(texts, items)),
        )

    def _sharing_buckets(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        with _assign_candidate_groups(items, self.crowd_texts) as groups:
            matched = frames.join_materialized(
                texts, groups.select("id"), ["id"], "left_semi"
            )
            candidates = matched.join(groups, "id").withColumn("core", lit(False))
            return frames.store(candidates, "candidates")

    def _with_crowds_split(self, candidates: DataFrame) -> DataFrame:
        oversized = candidates.where("crowd_size IS NOT NULL")
        prefix_filter = PrefixFilter(self.ngram, self.threshold)
        if oversized.isEmpty() or (split := prefix_filter.split(oversized)) is None:
            return candidates
        bands = "array_except(buckets, crowds) || coalesce(instead, array()) AS bands"
        items = candidates.join(split, "id", "left").selectExpr(
            "id", "copies", "n_ngrams", bands
        )
        return self._sharing_buckets(candidates.select("id", "text"), items)

    def _signatures(self, texts: DataFrame) -> DataFrame:
        n = self.ngram
        banding = LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)

        def compute_signatures(arrays):
            for batch in iter_text_batches(arrays):
                ngrams, bounds = ngram_hashes(batch, n)
                bands = banding.band_hashes(ngrams, bounds)
                offsets = np.arange(len(batch) + 1) * banding.bands
                yield {
                    "n_ngrams": np.diff(bounds),
                    "bands": list_array(offsets, bands.ravel()),
                }

        signatures = texts.select(
            "id",
            frames.content_digest("text").alias("digest"),
            frames.apply_arrow_udf(
                compute_signatures, "n_ngrams long, bands array<long>", "text"
            ),
        )
        return signatures.withColumn("digest", expr("if(n_ngrams > 0, digest, NULL)"))

    def _in_blocks(self, candidates: DataFrame) -> DataFrame:
        """Add `block_no` and `n_blocks`, sized so tiles fit in memory and keep all tasks busy."""
        weight = greatest("n_ngrams", lit(self.block_ngrams // _MAX_BLOCK_TEXTS))
        keys = ["home", "core"]
        sizes = candidates.groupBy(keys).agg(
            ceil(F.sum(weight) / self.block_ngrams).alias("fewest"),
            ceil(count("*") / _MIN_BLOCK_TEXTS).alias("most"),
        )
        large_groups = frames.store(sizes.where("greatest(fewest, most) > 1"), "large")
        target_blocks = math.sqrt(4 * frames.get_shuffle_partitions(candidates))
        scale = min(
            1.0, target_blocks / (large_groups.agg(F.sum("most")).first()[0] or 1)
        )
        n_blocks = greatest("fewest", ceil(col("most") * scale))
        block_counts = large_groups.select(*keys, n_blocks.alias("n_blocks"))
        placed = lookup_join(candidates, block_counts, keys, salt_by="id").fillna(
            {"n_blocks": 1}
        )
        return placed.withColumn("block_no", expr("pmod(xxhash64(id), n_blocks)"))

    def _with_cores(self, placed: DataFrame) -> DataFrame:
        """Set `core`. The bound holds for any centre, so each group uses its first block's."""
        n = self.ngram
        core_threshold = (1 + self.threshold) / 2

        def compute_centre(block):
            hashes = majority_ngrams(*ngram_hashes(Texts.of(block["text"]), n))
            group = block.select(["home", "n_blocks"])[:1]
            return group.append_column("centre", [[hashes.tobytes()]])

        def find_core_ids(block, centres):
            if not (len(block) and len(centres)):
                return block.select(["id"])[:0]
            hashes = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
            similarity = jaccard_with(hashes, *ngram_hashes(Texts.of(block["text"]), n))
            return block.select(["id"]).filter(similarity > core_threshold + 1e-12)

        block_keys = ["home", "block_no"]
        large_groups = placed.where("n_blocks > 1").select(
            *block_keys, "n_blocks", "id", "text"
        )
        centres = large_groups.where("block_no = 0").groupBy("home")
        centres = centres.applyInArrow(
            compute_centre, "home long, n_blocks long, centre binary"
        )
        centres = centres.withColumn(
            "block_no", expr("explode(sequence(0L, n_blocks - 1))")
        )
        cores = large_groups.groupBy(block_keys).cogroup(centres.groupBy(block_keys))
        cores = frames.store(cores.applyInArrow(find_core_ids, "id long"), "cores")
        candidates = placed.drop("core", "n_blocks", "block_no")
        cores = cores.withColumn("core", lit(True))
        flagged = frames.join_materialized(candidates, cores, ["id"], "left")
        return frames.store(flagged.fillna({"core": False}), "candidates")


def _verify_candidates(
    tile: pa.Table, ngram: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices and similarity of each distinct linked pair in a tile."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    similarity = jaccard_matrix(
        *ngram_hashes(Texts.of(tile["text"]), ngram), left, right
    )
    linked = similarity >= threshold
    rows, cols = np.nonzero(np.triu(linked, 1) if low == high else linked)
    return left[rows], right[cols], similarity[rows, cols]


@contextmanager
def _assign_candidate_groups(items: DataFrame, crowd_texts: int) -> Iterator[DataFrame]:
    """Yield the texts that share `buckets`, with `home` set to the minimum id in those buckets.

    Oversized buckets are also listed in `crowds`; `crowd_size` is the size of the smallest one.
    """
    banded = items.select("id", "copies", "n_ngrams", explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(
        F.min("id").alias("least"), count("*").alias("n")
    )
    is_oversized = col("n") > crowd_texts
    with cached(sizes.where("n > 1")) as shared_buckets:
        groups = (
            lookup_join(banded, shared_buckets, ["bucket"], salt_by="id", how="inner")
            .groupBy("id", "copies", "n_ngrams")
            .agg(
                F.min("least").alias("home"),
                collect_list("bucket").alias("buckets"),
                collect_list(when(is_oversized, col("bucket"))).alias("crowds"),
                F.min(when(is_oversized, col("n"))).alias("crowd_size"),
            )
        )
        with cached(groups):
            yield groups


def _tiles(placed: DataFrame) -> DataFrame:
    """Replicate each text, with its `block`, to every block pair (`low`, `high`) that needs it."""
    group = "struct(home, core, n_blocks)"
    banded = placed.selectExpr("id", f"{group} AS own", "explode(buckets) AS bucket")
    bucket_groups = banded.groupBy("bucket").agg(
        sort_array(collect_set("own")).alias("homes")
    )
    multi_group_buckets = frames.store(
        bucket_groups.where("size(homes) > 1"), "spanning"
    )
    # The arrays vary in length, so let Spark decide from their size in bytes whether to broadcast.
    # If it does not, it splits the skewed partitions of large buckets.
    adjacent = banded.join(multi_group_buckets, "bucket").groupBy("id")
    adjacent = adjacent.agg(expr("array_distinct(flatten(collect_set(homes))) AS met"))
    partners = f"filter(coalesce(met, array({group})), other -> NOT (core AND other = {group}))"
    blocks = "transform(sequence(0L, other.n_blocks - 1), n -> xxhash64(other.home, other.core, n))"
    return (
        placed.join(adjacent, "id", "left")
        .selectExpr(
            *("id", "copies", "text", "xxhash64(home, core, block_no) AS block"),
            f"explode(flatten(transform({partners}, other -> {blocks}))) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
