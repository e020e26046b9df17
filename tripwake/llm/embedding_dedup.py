"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index.

Exact duplicates are merged first. Each distinct vector is then a *member* of one grid cell and
*probes* its nearest cells. Those lie along a few rows and columns of the grid, so each row or
column is one *shard*, and a vector is shuffled once for all the cells it probes there. Oversized
shards are split into tiles, so no cell is truncated. Each tile verifies its pairs exactly.

In a dense cell, the vectors within half the threshold angle of the centroid are all linked to each
other. This *core* becomes a separate cell that its own members need not probe, which keeps the
cost linear for large groups of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripwake.llm import frames
from tripwake.llm.links import (
    TILE_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    assign_duplicate_clusters,
    summarise_cliques,
    summarise_tile,
)
from tripwake.llm.multi_index import MultiIndex, ShardLayout, unit_vectors
from tripwake.llm.texts import lengths_to_bounds, list_array, segment_ids
from tripwake.operators.joins import lookup_join
from tripwake.sources.tables import create_empty_df

_MIN_VECTORS_PER_CENTROID = 16
_PROBES_PER_MEMBER = 8


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose cosine similarity, in double precision, is at least `threshold`.

    The codebooks are trained on at most `sample_rows` vectors and sized for about `cell_rows`
    vectors per cell; every vector is indexed. The number of probed cells is tuned so that
    `query_rows` sampled queries reach the target `recall` on both their true neighbours, found by
    brute force over all rows, and synthetic neighbours placed exactly at the threshold.
    A tile holds members totalling about `tile_values` components, and at most eight times as many
    probing vectors. A cell with more than `block_rows` members is split into tiles of that size.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked, nor are vectors of different lengths. Ids must be integers. Rows with a null id are
    dropped, and rows that share an id are deduplicated, keeping the vector that sorts last.
    """

    threshold: float = 0.95
    recall: float = 0.99
    cell_rows: int = 32
    sample_rows: int = 32_768
    query_rows: int = 2048
    block_rows: int = 2048
    tile_values: int = 2**21
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("the threshold and the recall must lie in (0, 1]")

    def components(self, df: DataFrame) -> DataFrame:
        """Return each vector's id, `n_links`, `component_id` (minimum connected id) and `kept`.

        `measured_recall` is the recall of the sampled queries on their true neighbours.
        """
        vectors = frames.deduplicate_by_id(df, self.id_col, self.vector_col).select(
            col(self.id_col).cast("long").alias("id"),
            col(self.vector_col).alias("vector"),
        )
        members = vectors.withColumn("digest", _vector_digest(col("vector")))
        items = deduplicate_by_digest(members, "vector")
        summaries, recall = self._search(items)
        return assign_duplicate_clusters(members, items, summaries).select(
            col("id").alias(self.id_col),
            "n_links",
            col("root").alias("component_id"),
            expr("id = root AS kept"),
            lit(recall).alias("measured_recall"),
        )

    def _search(self, items: DataFrame) -> tuple[DataFrame, float]:
        """Return the summaries of all tiles and the recall measured against brute force."""
        n_items = items.count()
        if not n_items:
            return create_empty_df(items.sparkSession, TILE_SUMMARY_SCHEMA), 1.0
        sample_df = items.where(pmod(xxhash64("digest"), n_items) < self.sample_rows)
        sample_df = sample_df.orderBy("digest").limit(self.sample_rows).select("vector")
        sample = unit_vectors(sample_df.toArrow()["vector"])
        rng = np.random.default_rng(0)
        # Hold the queries out of training to avoid overestimating recall.
        queries = sample[::2][: self.query_rows]
        training = sample
        if len(sample) > 1:
            training = np.delete(sample, 2 * np.arange(len(queries)), axis=0)
        side = math.ceil(min(math.sqrt(n_items / self.cell_rows), len(training) / 8))
        index = MultiIndex.fit(training, side, rng)

        exact = self._true_neighbours(items, index, queries)
        synthetic = self._farthest_neighbours(index, queries, rng)
        n_cells = max(
            index.cells_for_recall(queries, n, self.recall) for n in (exact, synthetic)
        )

        tile_rows = max(1, self.tile_values // index.width)
        # Shard sizes vary, so leave a third of a tile as headroom for the average shard.
        shards = ShardLayout(
            side, min(side, math.ceil(1.5 * n_items / side / tile_rows))
        )
        centroids = self._centres(index, sample, n_items)
        assigned = self._with_visits(items, index, n_cells, centroids, shards)
        cores = assigned.where("size(homes) = 1").selectExpr(
            "id", "copies", "homes[0] AS clique"
        )
        tiles = self._tiles(assigned, shards.width, tile_rows).groupBy(
            "shard", "length", "tile"
        )
        threshold = self.threshold
        block_rows = self.block_rows

        def summarise(tile):
            link_batches = _verify_candidates(tile, threshold, block_rows)
            return pa.concat_tables(
                summarise_tile(tile, *batch) for batch in link_batches
            )

        summaries = tiles.applyInArrow(summarise, TILE_SUMMARY_SCHEMA)
        recall = float(index.recall_curve(queries, exact, n_cells)[-1])
        return summaries.union(summarise_cliques(cores)), recall

    def _centres(self, index: MultiIndex, sample: np.ndarray, n_items: int) -> dict:
        """Return the unit centroid of each cell that the sample suggests fills much of a tile."""
        cells = index.cells(sample)
        cell_ids, counts = np.unique(cells, return_counts=True)
        is_dense = counts >= max(
            _MIN_VECTORS_PER_CENTROID, self.block_rows / 8 * len(sample) / n_items
        )
        means = {
            cell: sample[cells == cell].mean(axis=0) for cell in cell_ids[is_dense]
        }
        return {
            cell: mean / np.linalg.norm(mean)
            for cell, mean in means.items()
            if mean.any()
        }

    def _true_neighbours(
        self, items: DataFrame, index: MultiIndex, queries: np.ndarray
    ) -> np.ndarray:
        """Count each query's neighbours per cell by brute force, excluding the query itself."""
        threshold = self.threshold
        block_rows = self.block_rows

        def count_neighbours(batches):
            for batch in batches:
                for start in range(0, len(batch), block_rows):
                    block = unit_vectors(
                        batch["vector"].slice(start, block_rows), index.width
                    )
                    query, row = np.nonzero(queries @ block.T >= threshold)
                    keys = query * index.side**2 + index.cells(block)[row]
                    yield pa.record_batch(
                        list(np.unique(keys, return_counts=True)), ["at", "n"]
                    )

        counts = items.select("vector").mapInArrow(count_neighbours, "at long, n long")
        counts = counts.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        query, cell = np.divmod(counts["at"].to_numpy(), index.side**2)
        n_neighbours = counts["n"].to_numpy() - (cell == index.cells(queries)[query])
        return np.column_stack((query, cell, n_neighbours))[n_neighbours > 0]

    def _farthest_neighbours(
        self, index: MultiIndex, queries: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return, for each query, the cell of a random synthetic neighbour at the threshold."""
        tangents = rng.normal(size=queries.shape)
        tangents -= queries * np.sum(tangents * queries, axis=1, keepdims=True)
        tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
        cells = index.cells(
            self.threshold * queries + math.sqrt(1 - self.threshold**2) * tangents
        )
        return np.column_stack((np.arange(len(cells)), cells, np.ones_like(cells)))

    def _with_visits(
        self,
        items: DataFrame,
        index: MultiIndex,
        n_cells: int,
        centroids: dict,
        shards: ShardLayout,
    ) -> DataFrame:
        """Add the shard addresses where each vector is a member (`homes`) and probes (`visits`).

        A vector belongs to its cell's row and column shards or, if it is in a core, only the core.
        Each pair is probed only from its lower-numbered cell; cores sort after all other cells.
        """
        core_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-12

        def assign_cells(batches):
            for batch in batches:
                vectors = unit_vectors(batch, index.width)
                matches_width = batch.value_lengths().to_numpy() == index.width
                nearest = index.traverse(vectors, n_cells)
                own_cell = nearest[:, :1]
                in_core = np.zeros((len(nearest), 1), bool)
                for cell in centroids.keys() & set(own_cell.ravel()):
                    rows = np.flatnonzero(matches_width & (nearest[:, 0] == cell))
                    in_core[rows, 0] = vectors[rows] @ centroids[cell] > core_cosine
                probes_cell = ~in_core & (nearest >= own_cell)
                probes_core = np.isin(nearest, list(centroids)) & (
                    ~in_core | (nearest > own_cell)
                )
                homes = (
                    shards.in_row(own_cell),
                    shards.in_column(own_cell),
                    shards.of_core(own_cell),
                )
                probes = shards.in_few_lines(nearest, probes_cell), shards.of_core(
                    nearest
                )
                yield {
                    "homes": _to_masked_lists(homes, (~in_core, ~in_core, in_core)),
                    "visits": _to_masked_lists(probes, (probes_cell, probes_core)),
                }

        addresses = frames.apply_arrow_udf(
            assign_cells, "homes array<int>, visits array<int>", "vector"
        )
        return frames.store(items.select("id", "copies", "vector", addresses), "visits")

    def _tiles(
        self, assigned: DataFrame, shard_width: int, tile_rows: int
    ) -> DataFrame:
        """Build tiles pairing each slice of a shard's members with each slice of its probes.

        `cell` is the vector's own address in the shard, or -1 if it is not a member of the shard.
        """
        shards_sql = f"array_distinct(transform(visits || homes, at -> int(at div {shard_width})))"
        in_shard = f"at -> at div {shard_width} = shard"
        sharded = assigned.withColumn("shard", explode(expr(shards_sql))).withColumns(
            {
                "visits": expr(f"filter(visits, {in_shard})"),
                "cell": expr(f"coalesce(get(filter(homes, {in_shard}), 0), -1)"),
            }
        )
        cell_counts = sharded.groupBy("shard", "cell").agg(
            expr("count_if(cell >= 0) AS hosts"),
            expr("count_if(size(visits) > 0) AS guests"),
        )
        n_blocks = ceil(F.max("hosts") / self.block_rows)
        tile_members = when(n_blocks > 1, min(self.block_rows, tile_rows)).otherwise(
            tile_rows
        )
        slice_counts = cell_counts.groupBy("shard").agg(
            greatest(ceil(F.sum("hosts") / tile_rows), n_blocks, lit(1)).alias("rows"),
            ceil((F.sum("guests") + 1) / (_PROBES_PER_MEMBER * tile_members)).alias(
                "columns"
            ),
        )
        oversized_shards = frames.store(
            slice_counts.where("rows * columns > 1"), "crowded"
        )
        probe_tiles = "if(size(visits) > 0, sequence(column, rows * columns - 1, columns), array())"
        member_tiles = (
            "if(cell >= 0, sequence(row * columns, (row + 1) * columns - 1), array())"
        )
        return (
            lookup_join(sharded, oversized_shards, ["shard"], salt_by="id")
            .fillna({"rows": 1, "columns": 1})
            .selectExpr(
                "*",
                "pmod(hash(id), rows) AS row",
                "pmod(xxhash64(id), columns) AS column",
            )
            .selectExpr(
                "*", f"explode(array_union({probe_tiles}, {member_tiles})) AS tile"
            )
            .selectExpr(
                *(
                    "shard",
                    "size(vector) AS length",
                    "tile",
                    "id",
                    "copies",
                    "vector",
                    "cell",
                ),
                "cell >= 0 AND tile div columns = row AS is_member",
                "if(tile % columns = column, visits, array()) AS visits",
            )
        )


def _to_masked_lists(
    values: tuple[np.ndarray, ...], masks: tuple[np.ndarray, ...]
) -> pa.ListArray:
    """Stack the matrices horizontally and return each row's selected values as a list."""
    mask = np.hstack(masks)
    flat = pa.array(np.hstack(values)[mask], pa.int32())
    return list_array(lengths_to_bounds(mask.sum(axis=1)), flat)


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(rows[order], starts[1:])))


def _verify_candidates(
    tile: pa.Table, threshold: float, block_rows: int
) -> Iterator[np.ndarray]:
    """Yield a tile's linked row pairs, comparing each cell's members with its probes in blocks."""
    vectors = np.empty((len(tile), max(2, tile["length"][0].as_py())))
    for start in range(0, len(tile), block_rows):
        vectors[start : start + block_rows] = unit_vectors(
            tile["vector"].slice(start, block_rows)
        )
    ids, cells, is_member = (
        tile[name].to_numpy() for name in ("id", "cell", "is_member")
    )
    probed_cells = tile["visits"].combine_chunks()
    probe_rows = segment_ids(lengths_to_bounds(probed_cells.value_lengths().to_numpy()))
    probes_by_cell = _group_by_cell(probe_rows, probed_cells.flatten().to_numpy())

    links, n_links = [np.empty((2, 0), np.int64)], 0
    for cell, members in _group_by_cell(
        np.flatnonzero(is_member), cells[is_member]
    ).items():
        for start in range(0, len(probes_by_cell.get(cell, ())), block_rows):
            probes = probes_by_cell[cell][start : start + block_rows]
            dedup_mask = (cells[probes, None] != cell) | (
                ids[probes, None] < ids[members]
            )
            rows, cols = np.nonzero(
                dedup_mask & (vectors[probes] @ vectors[members].T >= threshold)
            )
            links.append(np.stack((probes[rows], members[cols])))
            if (n_links := n_links + len(rows)) > block_rows**2 / 4:
                yield np.concatenate(links, axis=1)
                links, n_links = links[:1], 0
    yield np.concatenate(links, axis=1)


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be normalised."""
    # array_contains returns null if a component is null. These functions support codegen;
    # higher-order functions with lambdas do not.
    all_numbers = ~array_contains(vector, math.nan)
    min_val = array_min(vector)
    max_val = array_max(vector)
    is_valid = (
        all_numbers
        & (min_val > -math.inf)
        & (max_val < math.inf)
        & ((min_val != 0) | (max_val != 0))
    )
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    return when(is_valid, digest)
