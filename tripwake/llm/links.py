"""Assign each row a duplicate cluster and link count from verified links between distinct items.

A group of n near-duplicates has O(n^2) links. These are found one tile at a time, and each tile
emits only one row per item: its link count and the minimum id connected to it within the tile.
Items close enough to a common centre form a clique by the triangle inequality and need no tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripwake.llm.frames import store
from tripwake.operators.components import connected_components
from tripwake.operators.joins import lookup_join

TILE_SUMMARY_SCHEMA = "id long, n_links long, root long"


def deduplicate_by_digest(members: DataFrame, *payload_cols: str) -> DataFrame:
    """Materialize one row per non-null `digest`: its minimum `id`, `copies` count and payload."""
    grouped = members.where("digest IS NOT NULL").groupBy("digest")
    payload_aggs = [F.first(name).alias(name) for name in payload_cols]
    items = grouped.agg(
        F.min("id").alias("id"), count("*").alias("copies"), *payload_aggs
    )
    return store(items, "items")


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def summarise_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarise links between a tile's rows as `TILE_SUMMARY_SCHEMA`. Needs `id` and `copies`."""
    ids, first, inverse = np.unique(
        tile["id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = tile["copies"].to_numpy()[first]
    left = inverse[left]
    right = inverse[right]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = ids[_find_component_roots(len(ids), left, right)]
    return pa.table({"id": ids, "n_links": n_links, "root": roots}).filter(n_links > 0)


def summarise_cliques(df: DataFrame) -> DataFrame:
    """Return `TILE_SUMMARY_SCHEMA` rows for items known to link to all others in their `clique`."""
    totals = df.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    with_totals = lookup_join(
        df, store(totals, "cliques"), ["clique"], salt_by="id", how="inner"
    )
    return with_totals.selectExpr("id", "total - copies AS n_links", "root")


def assign_duplicate_clusters(
    members: DataFrame, items: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each member's `id`, `n_links` to other members, and `root` (its cluster's minimum id).

    Members that share a digest are linked to each other; those with a null digest have no links.
    """
    summaries = store(summaries, "links")
    item_stats = (
        items.where("copies > 1")
        .selectExpr("id", "copies - 1 AS n_links", "id AS root")
        .union(summaries)
        .union(
            connected_components(summaries.select("id", "root")).selectExpr(
                "node", "0", "root"
            )
        )
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )
    linked = store(
        item_stats.join(items.select("id", "digest"), "id").drop("id"), "classes"
    )
    return lookup_join(
        members.select("id", "digest"), linked, ["digest"], salt_by="id"
    ).selectExpr("id", "coalesce(n_links, 0) AS n_links", "coalesce(root, id) AS root")
