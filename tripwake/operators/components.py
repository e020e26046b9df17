"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is logarithmic in the length of the longest chain, and
the number of edges never increases.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripwake.operators.joins import lookup_join
from tripwake.storage.scratch import cached, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


@contextmanager
def _with_min_neighbour(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the edges with each node's minimum neighbour added as `least`.

    The centre of a large star has many edges, so the join must handle skewed keys.
    """
    with cached(
        edges.groupBy("node").agg(F.min("other").alias("least"))
    ) as min_neighbours:
        yield lookup_join(edges, min_neighbours, ["node"], salt_by="other", how="inner")


def _contract(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    These link each node's larger neighbours, then its smaller ones, to its neighbourhood's minimum.
    """
    with _with_min_neighbour(_symmetrize_edges(edges)) as neighbours:
        larger_neighbours = neighbours.where("other > node")
        large_star = larger_neighbours.selectExpr(
            "other AS node", "least(node, least) AS other"
        )
        with _with_min_neighbour(large_star) as smaller_neighbours:
            small_star = smaller_neighbours.selectExpr(
                "if(other = least, node, other) node", "least AS other"
            )
            return materialize(small_star.distinct(), "stars")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("n"), F.min("other").alias("least"))
    )
    return degrees.where("least < node AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` is a two-column undirected edge list. The roots themselves have no output row.
    """
    stars = edges.toDF("node", "other").where("node != other")
    while True:
        stars = _contract(stars)
        if _is_star_forest(stars):
            return stars.withColumnRenamed("other", "root")
