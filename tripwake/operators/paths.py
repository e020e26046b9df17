"""Shortest paths from a source, using fixed edge costs or a timetable.

Relaxing one edge per Spark job would take as many jobs as the longest path has stops. Instead, the
edges are partitioned once into blocks that colocate each line's edges. Each iteration runs
Dijkstra's algorithm within every block that has updated labels, and Spark then keeps the best
label per node. The number of iterations depends on how often a shortest path crosses blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, concat_ws, expr, lit, struct

from tripwake.operators.sequences import Sequences, position
from tripwake.session import BROADCAST_ROWS, GRAPH_BLOCK_EDGES, register_module_by_value
from tripwake.storage.scratch import materialize

register_module_by_value(__name__)

Label = tuple[float, int]
Extend = Callable[[Label, float, float], Label | None]

_BLOCK_KEYS = ["graph", "block"]


def shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum `cost` to each reachable `node`, and the fewest `hops` at that cost.

    `links` has one row per `source` and `target`, with a positive `cost` and a `line` that the
    link belongs to. `sources` has the column `node`.
    """
    edges = links.withColumns({"graph": lit(0), "leaves": lit(0.0)})
    initial_labels = sources.withColumns({"graph": lit(0), "cost": lit(0.0)})
    return _relax_until_converged(edges, initial_labels, _extend_by_link).drop("graph")


def earliest_arrivals(rides: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest arrival `time` at each reachable `node`, per numeric `graph` ID.

    `rides` has one row per `graph`, `source`, `target` and departure time (`leaves`), with a later
    arrival time (`arrives`) and a `line`. `sources` has the columns `graph`, `node` and `time`.
    """
    edges = rides.withColumnRenamed("arrives", "cost")
    labels = _relax_until_converged(
        edges, sources.withColumnRenamed("time", "cost"), _extend_by_ride
    )
    return labels.selectExpr("graph", "node", "cost AS time")


def _extend_by_link(label: Label, leaves: float, cost: float) -> Label:
    return label[0] + cost, label[1] + 1


def _extend_by_ride(label: Label, leaves: float, arrives: float) -> Label | None:
    return (arrives, 0) if label[0] <= leaves else None


def _dijkstra(
    edges: pa.StructArray, initial_labels: pa.StructArray, extend: Extend
) -> dict[int, Label]:
    adjacency = defaultdict(list)
    for source, *edge in zip(*(column.to_pylist() for column in edges.flatten())):
        adjacency[source].append(edge)
    best_labels = {
        row["node"]: (row["cost"], row["hops"]) for row in initial_labels.to_pylist()
    }
    queue = sorted((label, node) for node, label in best_labels.items())
    while queue:
        label, node = heapq.heappop(queue)
        for target, departure, cost in adjacency.pop(node, ()):
            candidate = extend(label, departure, cost)
            if candidate and (
                target not in best_labels or candidate < best_labels[target]
            ):
                best_labels[target] = candidate
                heapq.heappush(queue, (candidate, target))
    return best_labels


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Materialize one row per `block`, holding an array of `edges` from a single `graph`.

    There are at least as many blocks as cluster cores, unless there are fewer edges than cores.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "edges")
    edges_per_core = math.ceil(edges.count() / spark.sparkContext.defaultParallelism)
    block_size = max(1, min(edges_per_core, GRAPH_BLOCK_EDGES.of(spark)))
    ordered_edges = Sequences.of(
        edges, ["graph"], ["line", "source", "target", "leaves"]
    )
    blocks = (
        ordered_edges.scan(place=position())
        .rows.withColumn("block", expr(f"(place - 1) div {block_size}"))
        .groupBy(_BLOCK_KEYS)
        .agg(collect_list(struct("source", "target", "leaves", "cost")).alias("edges"))
    )
    return materialize(blocks, "blocks", folders=_BLOCK_KEYS)


def _relax(blocks: DataFrame, frontier: DataFrame, extend: Extend) -> DataFrame | None:
    """Return the best labels within each block in `frontier`, or None if the frontier is empty.

    Only the blocks in the frontier are read.
    """
    active_blocks = frontier.groupBy(_BLOCK_KEYS).count().collect()
    if not active_blocks:
        return None
    labels = frontier.groupBy(_BLOCK_KEYS).agg(
        expr("collect_list(struct(node, cost, hops)) AS starts")
    )
    if sum(count for *_, count in active_blocks) <= BROADCAST_ROWS.of(
        blocks.sparkSession
    ):
        labels = broadcast(labels)

    def relax_batches(batches):
        for batch in batches:
            for graph, edges, initial_labels in zip(
                batch["graph"], batch["edges"], batch["starts"]
            ):
                best_labels = _dijkstra(edges.values, initial_labels.values, extend)
                yield pa.record_batch(
                    {
                        "graph": pa.repeat(graph, len(best_labels)),
                        "node": pa.array(best_labels.keys(), pa.int64()),
                        "cost": pa.array(
                            [cost for cost, _ in best_labels.values()], pa.float64()
                        ),
                        "hops": pa.array(
                            [hops for _, hops in best_labels.values()], pa.int64()
                        ),
                    }
                )

    is_active = concat_ws(" ", *_BLOCK_KEYS).isin(
        [f"{graph} {block}" for graph, block, _ in active_blocks]
    )
    schema = "graph int, node bigint, cost double, hops bigint"
    return (
        blocks.where(is_active)
        .join(labels, _BLOCK_KEYS)
        .mapInArrow(relax_batches, schema)
    )


def _relax_until_converged(
    edges: DataFrame, initial_labels: DataFrame, extend: Extend
) -> DataFrame:
    blocks = _partition_edges(edges)
    node_blocks = blocks.selectExpr(
        *_BLOCK_KEYS, "explode(array_distinct(edges.source)) AS node"
    )
    node_blocks = materialize(node_blocks, "entries")
    labels = initial_labels.selectExpr(
        "graph", "node", "double(cost) AS cost", "0L AS hops", "true AS new"
    )
    labels = materialize(labels, "labels")
    while True:
        candidates = _relax(
            blocks, labels.where("new").join(node_blocks, ["graph", "node"]), extend
        )
        if candidates is None:
            return labels.drop("new")
        best_labels = (
            candidates.withColumn("new", lit(True))
            .unionByName(labels.withColumn("new", lit(False)))
            .groupBy("graph", "node")
            .agg(F.min(struct("cost", "hops", "new")).alias("best"))
        )
        labels = materialize(best_labels.select("graph", "node", "best.*"), "labels")
