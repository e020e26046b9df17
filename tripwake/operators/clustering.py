"""K-means clustering with Lloyd's algorithm, running several initializations in the same Spark jobs.

MLlib's KMeans uses a single initialization that depends on partitioning, so the same rows can
cluster differently. It also fails when there are fewer distinct rows than clusters. This
implementation selects the initial centres deterministically by hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    transform,
    xxhash64,
)

from tripwake.functions.columns import nested_literal

Centres = list[list[float]]

_N_INITIALIZATIONS = 8
# A run has converged when at most this fraction of the rows would still change cluster.
_SETTLED_SHARE = 0.005


class _Clustering(NamedTuple):
    """The result of assigning each row to its nearest centre in `centres`."""

    cost: float
    centres: Centres
    means: Centres
    moved_share: float


def _squared_distances_sql(columns: Sequence[str], centres_sql: str, k: int) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {centres_sql}[{i}][{axis}], 2)"
            for axis, name in enumerate(columns)
        )
        for i in range(k)
    )
    return f"array({', '.join(distance_exprs)})"


def _sample_initial_centres(
    rows: DataFrame, columns: Sequence[str], k: int, seed: int
) -> list[Centres]:
    points = rows.select(
        array(*(F.round(name, 9) for name in columns)).alias("point")
    ).distinct()
    hash_ordered = points.orderBy(xxhash64("point", lit(seed)))
    sample = [row.point for row in hash_ordered.take(k * _N_INITIALIZATIONS)]
    if len(sample) < k:
        return [sample] if sample else []
    return [sample[offset : offset + k] for offset in range(0, len(sample) - k + 1, k)]


def _assign_clusters(
    rows: DataFrame,
    columns: Sequence[str],
    centre_updates: list[tuple[Centres, Centres]],
) -> list[_Clustering]:
    """Return one clustering per (old, new) pair of centres, assigning rows to the new centres."""
    k = len(centre_updates[0][0])
    runs = posexplode(
        nested_literal(centre_updates, "array<array<array<array<double>>>>")
    ).alias("run", "move")
    cluster_stats = (
        rows.select(*columns, runs)
        .selectExpr(
            *columns,
            "run",
            f"{_squared_distances_sql(columns, 'move[0]', k)} AS old",
            f"{_squared_distances_sql(columns, 'move[1]', k)} AS new",
        )
        .withColumn("cluster", expr("array_position(new, array_min(new))"))
        .groupBy("run", "cluster")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(cluster != array_position(old, array_min(old))) AS n_moved"),
            expr("sum(array_min(new)) AS cost"),
            expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS mean"),
        )
        .collect()
    )
    clusterings = []
    for run, run_stats in groupby(sorted(cluster_stats), key=lambda row: row.run):
        _, cluster_ids, sizes, moved_counts, costs, means = zip(*run_stats)
        nonempty_centres = [
            centre_updates[run][1][cluster_id - 1] for cluster_id in cluster_ids
        ]
        clusterings.append(
            _Clustering(
                sum(costs),
                nonempty_centres,
                list(means),
                sum(moved_counts) / sum(sizes),
            )
        )
    return clusterings


def _run_until_converged(
    rows: DataFrame, columns: Sequence[str], initial_centres: list[Centres]
) -> list[_Clustering]:
    """Iterate until most runs have converged, discarding any run that produces an empty cluster.

    Each iteration reduces a run's cost, which guarantees termination.
    """
    active, converged = (
        _assign_clusters(rows, columns, list(zip(initial_centres, initial_centres))),
        [],
    )
    k = max(len(clustering.centres) for clustering in active)
    while True:
        active = [clustering for clustering in active if len(clustering.means) == k]
        if not active or len(converged) > len(active):
            return converged
        centre_updates = [
            (clustering.centres, clustering.means) for clustering in active
        ]
        steps = list(zip(active, _assign_clusters(rows, columns, centre_updates)))
        converged += [old for old, new in steps if new.moved_share <= _SETTLED_SHARE]
        active = [new for _, new in steps if new.moved_share > _SETTLED_SHARE]


def k_means(rows: DataFrame, columns: Sequence[str], k: int) -> Column:
    """Return each row's cluster ID, numbered from 1 by ascending sum of the cluster's means.

    `rows` is scanned once per iteration, so it should be materialized. No cluster is empty, and
    there are fewer than `k` clusters only if there are fewer than `k` distinct rows. The result
    always comes from a converged run.
    """
    for seed in count():
        initial_centres = _sample_initial_centres(rows, columns, k, seed)
        if not initial_centres:
            return lit(1)
        if converged := _run_until_converged(rows, columns, initial_centres):
            break

    best = min(converged)
    sorted_centres = [
        centre for _, centre in sorted(zip(map(sum, best.means), best.centres))
    ]

    def squared_distance(centre: Column) -> Column:
        return sum(
            F.pow(col(name) - centre[axis], 2) for axis, name in enumerate(columns)
        )

    distances = transform(
        nested_literal(sorted_centres, "array<array<double>>"), squared_distance
    )
    return array_position(distances, array_min(distances)).cast("int")
