"""Mix sources to target weights by hash-based sampling, using only native Spark expressions.

A source with target T and size S is repeated in full floor(T / S) times, plus one extra copy of
the documents whose hash is below a threshold. The threshold comes from a histogram of sizes over
the leading hash bits. Only the bucket containing the target is refined, using the next bits,
until it holds a single document. The corpus is then filtered without being sorted or shuffled.

All budgets use the same hash, so a smaller budget's mix is a subset of a larger budget's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tripwake.functions.columns import ColumnOrName
from tripwake.llm import frames
from tripwake.operators.joins import lookup_join

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each source a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select(col(source_col).alias("name")).distinct()
    sources = sources.orderBy(asc_nulls_last("name")).select(
        "name",
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("place"),
    )
    sources = frames.store(sources, "sources")
    # One offset per sorted partition converts partition-local positions into global ranks.
    partitions = sources.groupBy("part").agg(
        count("*").alias("n"), F.min("place").alias("first")
    )
    offsets = partitions.selectExpr(
        "part", "sum(n) OVER (ORDER BY part) - n - first AS shift"
    )
    cycle_index = expr(f"int((place + shift) % {len(cycle)})")
    weight = get(lit([float(value) for value in cycle]), cycle_index).alias("weight")
    ranked = sources.join(broadcast(offsets), "part")
    return ranked.select(col("name").alias(source_col), weight)


def _key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("name"))


@dataclass(frozen=True)
class SourceMixer:
    """Allocates `budgets`, given as fractions of the corpus size, across sources by weight.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight until all fit. Documents are never split, so a source misses its target by at most half
    a document. Sampling depends only on the ids and the `seed`.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null or
    negative sizes count as 0. Rows with the same id, including null, are sampled together.
    """

    budgets: tuple[float, ...] = (1.0,)
    max_epochs: float = 3.0
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"

    def sizes(self, docs: DataFrame, size: Column) -> DataFrame:
        """Materialize each document's id, source and `size`, so texts are only scanned once."""
        sizes = docs.select(
            self.id_col, self.source_col, greatest(size, lit(0)).alias("size")
        )
        return frames.store(sizes, "sizes")

    def plan(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Materialize one row per source with `source_size` and per-budget target and threshold."""
        hashed = sizes.select(
            _key(self.source_col).alias("key"), self._lot().alias("lot"), "size"
        )
        targets = frames.store(self._targets(hashed, weights), "targets")
        quota = expr(
            "struct(budget, target, epochs, coalesce(threshold, 0) AS threshold)"
        )
        plan = (
            targets.join(
                _sampling_thresholds(hashed, targets), ["key", "budget"], "left"
            )
            .groupBy("key", "source_size")
            .agg(sort_array(collect_list(quota)).alias("quotas"))
        )
        return frames.store(plan, "mix")

    def mark(self, docs: DataFrame, plan: DataFrame) -> DataFrame:
        """Add `source_size` and, for each budget, the source's `targets` and the row's `copies`."""
        packed = frames.pack(docs, key=_key(self.source_col), lot=self._lot())
        copies_sql = (
            "transform(quotas, quota -> quota.epochs + if(lot < quota.threshold, 1, 0))"
        )
        annotated = lookup_join(packed, plan, ["key"], salt_by="lot").withColumns(
            {"targets": col("quotas.target"), "copies": expr(copies_sql)}
        )
        return frames.unpack(annotated, "source_size", "targets", "copies")

    def take(
        self, docs: DataFrame, plan: DataFrame, budget_index: int = 0
    ) -> DataFrame:
        """Return the mix for one budget, with one row per sampled copy."""
        packed = frames.pack(docs, id=col(self.id_col), source=col(self.source_col))
        annotated = replace(self, id_col="id", source_col="source").mark(packed, plan)
        repeats = explode(array_repeat(lit(0), col("copies")[budget_index].cast("int")))
        return frames.unpack(annotated.select("row", repeats))

    def _lot(self) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed), self.id_col), 64 - _HASH_BITS
        )

    def _targets(self, hashed: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's `target` per budget, as full `epochs` and a remainder (`rest`)."""
        keyed_weights = weights.select(
            _key(self.source_col).alias("key"), col("weight").cast("double")
        )
        sources = (
            hashed.unionByName(keyed_weights, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                expr("sum(size) AS source_size"),
                expr("greatest(max(weight), 0) AS weight"),
            )
            .where("source_size IS NOT NULL")
            .withColumn("most", col("source_size") * float(self.max_epochs))
        )
        sources = frames.store(sources, "sources")
        total_size = sources.agg(F.sum("source_size")).first()[0] or 0
        scales = [
            _target_per_weight(sources, total_size * budget) for budget in self.budgets
        ]
        return (
            sources.select("*", posexplode(lit(scales)).alias("budget", "level"))
            .withColumn(
                "target", expr("if(weight > 0, least(most, weight * level), 0)")
            )
            .withColumn(
                "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
            )
            .withColumn("rest", expr("target - epochs * source_size"))
        )


def _target_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the target per unit of weight after redistributing the excess of capped sources."""
    scale = 0.0
    while True:
        is_capped = col("most") <= col("weight") * scale
        capped_size, uncapped_weight = (
            sources.where("weight > 0")
            .agg(
                F.sum(when(is_capped, col("most"))),
                F.sum(when(~is_capped, col("weight"))),
            )
            .first()
        )
        if not uncapped_weight:
            return float("inf")
        next_scale = (budget - (capped_size or 0)) / uncapped_weight
        if next_scale <= scale:
            return scale
        scale = next_scale


def _sampling_thresholds(hashed: DataFrame, targets: DataFrame) -> DataFrame:
    """Find, per source and budget, the hash threshold whose sampled size is closest to `rest`."""
    pending = targets.where("rest > 0").selectExpr(
        "key", "0L AS prefix", "budget", "rest"
    )
    bucket_window = Window.partitionBy("key", "prefix").orderBy("bucket")
    results = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = hashed.withColumn(
            "prefix", shiftright("lot", shift + _BUCKET_BITS)
        )
        if results:
            prefixes = pending.select("key", "prefix")
            candidates = lookup_join(
                candidates, prefixes, ["key", "prefix"], "lot", how="left_semi"
            )
        boundaries = (
            candidates.where("size > 0")
            .groupBy("key", "prefix", shiftright("lot", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("lot").alias("low"),
                F.max("lot").alias("high"),
            )
            .withColumn("below", F.sum("size").over(bucket_window) - col("size"))
            .join(pending, ["key", "prefix"])
            .where("below < rest AND rest <= below + size")
            .selectExpr(
                *("key", "bucket AS prefix", "budget", "rest - below AS rest"),
                "if(low = high, low + if(2 * (rest - below) >= size, 1, 0), NULL) AS threshold",
            )
        )
        results.append(frames.store(boundaries, "boundaries"))
        pending = results[-1].where("threshold IS NULL").drop("threshold")
        if pending.isEmpty():
            break
    resolved = reduce(DataFrame.union, results).where("threshold IS NOT NULL")
    return resolved.select("key", "budget", "threshold")
