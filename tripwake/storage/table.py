"""Parquet tables with atomic, idempotent writes.

Spark cannot update a Parquet directory in place. Each write therefore goes to new directories under
`data/`, one per affected partition, and becomes visible once they are committed to the manifest,
which lists the table's active directories. A read is a plain scan of those directories.

A table supports one writer at a time: of two concurrent writes, the second fails with no effect.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from tripwake.sources.tables import create_empty_df
from tripwake.storage.files import COMPACT_CODEC, ManagedDirectory, VersionedDocument
from tripwake.storage.scratch import materialize

# Compact a partition's same-generation directories into the next generation at this count.
FOLDERS_PER_MERGE = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NO_DRAFT = "none"
_MAX_RANGES = 4096
_MAX_PUSHDOWN_RANGES = 32


class Step(NamedTuple):
    """A numbered unit of a job's work. Tables skip steps that they have already committed.

    A flush that may be incomplete is written as a named *draft*, which a later step can overwrite.
    `drafts` holds a (flush number, draft name) pair for each draft that this step writes, and
    `open_draft` names the one that can still be overwritten afterwards.
    """

    job: str
    number: int
    drafts: tuple[tuple[int, str], ...] = ()
    open_draft: str | None = None

    def __str__(self) -> str:
        return f"{self.job}-{self.number:08d}"

    def draft_name(self, otherwise: str) -> Column:
        """Return a column that maps `flush_no` to its draft name, defaulting to `otherwise`."""
        name = lit(otherwise)
        for flush_no, draft in self.drafts:
            name = when(col("flush_no") == flush_no, draft).otherwise(name)
        return name


class PartitionSpec(NamedTuple):
    """A partition column `name` of type `kind`, derived from `source` by the expression `sql`."""

    name: str = "slot"
    kind: str = "bigint"
    sql: str = "0"
    source: str | None = None

    @classmethod
    def by_date(cls, name: str, source: str) -> PartitionSpec:
        return cls(name, "date", f"CAST({source} AS date)", source)

    @classmethod
    def by_range(cls, source: str, bits: int) -> PartitionSpec:
        """Partition by ranges of 2**bits ids, with a modulo to cap partitions from outlier ids."""
        return cls(
            "slot",
            "bigint",
            f"pmod(shiftright({source}, {bits}), {_MAX_RANGES})",
            source,
        )

    @classmethod
    def by_column(cls, name: str, kind: str) -> PartitionSpec:
        return cls(name, kind, name, name)

    def partition(self) -> Column:
        """Return each row's partition value, formatted as in the directory name."""
        return expr(f"coalesce(string({self.sql}), '{_NULL_PARTITION}')")


class _LeafPartition(NamedTuple):
    part: str
    partition: str
    draft: str
    generation: int


@dataclass
class _Manifest:
    version: int = 0
    folders: list[_LeafPartition] = field(default_factory=list)
    steps: dict[str, tuple[int, str | None]] = field(default_factory=dict)
    adopted: str | None = None
    replaced_in_adopted: list[str] = field(default_factory=list)

    def has_taken(self, step: Step | None) -> bool:
        return step is not None and step.number <= self.steps.get(step.job, (-1,))[0]

    def open_drafts(self) -> list[str]:
        return [draft for _, draft in self.steps.values() if draft]


class Table:
    """A table that supports append, upsert by `key` and overwrite. It is empty until written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        division: PartitionSpec = PartitionSpec(),
    ):
        self.spark = spark
        self.key = list(key)
        self.schema = StructType.fromDDL(schema)
        self.division = division
        self._stored_schema = f"{schema}, part string, draft string"
        if division.name not in self.schema.names:
            self._stored_schema += f", {division.name} {division.kind}"
        self._data = ManagedDirectory(spark, f"{path}/data")
        self._versions = VersionedDocument(spark, f"{path}/versions")
        self._retired: set[str] = set()

    def exists(self) -> bool:
        return self._current().version > 0

    def has_taken(self, step: Step) -> bool:
        return self._current().has_taken(step)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes are not visible."""
        return self._rows(self._current(), partitions).drop("draft")

    def read_added(self) -> DataFrame:
        """Read the rows written to this table, excluding adopted external data."""
        return self._scan(self._current().folders).drop("draft")

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows that could match `rows` on the partition source column.

        The scan is pruned to the partitions of `rows` and, if there are few, their min/max ranges.
        """
        if not self.exists():
            return self.read()
        source = col(self.division.source)
        bounds = F.min(source).cast("string"), F.max(source).cast("string")
        by_partition = rows.where(source.isNotNull()).groupBy(self.division.partition())
        ranges = by_partition.agg(*bounds).collect()
        pruned_df = self.read([partition for partition, *_ in ranges])
        if len(ranges) > _MAX_PUSHDOWN_RANGES:
            return pruned_df
        return pruned_df.where(
            reduce(or_, (source.between(*bounds) for _, *bounds in ranges), lit(False))
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        return {
            name
            for (name,) in rows.select(self.division.partition()).distinct().collect()
        }

    def contents(self) -> dict[str, list[str]]:
        """Map each written partition to directory ids that change whenever its rows change."""
        manifest = self._current()
        contents = {name: [] for name in manifest.replaced_in_adopted}
        for leaf in manifest.folders:
            contents.setdefault(leaf.partition, []).append(f"{leaf.part}/{leaf.draft}")
        return contents

    def adopt(self, path: str) -> None:
        """Initialize the table from external Parquet data, read in place and never modified."""
        external_path = ManagedDirectory(self.spark, path).absolute()
        self._commit(_Manifest(self._current().version, adopted=external_path), [])

    def clear(self) -> None:
        """Truncate the table and reset its committed steps."""
        self._commit(_Manifest(self._current().version), [])

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        """Append rows. Rows that belong to a draft replace that draft's previous rows."""
        manifest = self._current()
        if not manifest.has_taken(step):
            replaced_drafts = {name for _, name in step.drafts} if step else ()
            draft = step.draft_name(_NO_DRAFT) if step else lit(_NO_DRAFT)
            retained = [
                leaf for leaf in manifest.folders if leaf.draft not in replaced_drafts
            ]
            retained = self._merged(retained, manifest.open_drafts())
            self._commit(
                manifest, retained + self._write(rows.withColumn("draft", draft)), step
            )

    def upsert(
        self, rows: DataFrame, step: Step | None = None, keys: DataFrame | None = None
    ) -> None:
        """Insert `rows`, replacing stored rows with the same key, or matching `keys` if given.

        Null keys never match. Only affected partitions are rewritten. A row whose `draft` column
        names an open draft is replaced when that draft is overwritten.
        """
        manifest = self._current()
        if manifest.has_taken(step) or not (manifest.folders or manifest.adopted):
            return self.append(rows, step and Step(step.job, step.number))
        rows = materialize(self._typed(rows, *{"draft"} & set(rows.columns)), "changes")
        keys = rows.select(self.key) if keys is None else keys
        source_cols = [self.division.source] if self.division.source else []
        deletes_df = keys
        if not set(source_cols) <= set(keys.columns):
            deletes_df = self._rows(manifest).join(keys, keys.columns, "left_semi")
        affected = self.partitions_of(
            deletes_df.select(source_cols).union(rows.select(source_cols))
        )
        retained_df = self._rows(manifest, affected).join(
            keys.distinct(), keys.columns, "left_anti"
        )
        self._swap(
            manifest,
            affected,
            retained_df.unionByName(rows, allowMissingColumns=True),
            step,
        )

    def replace(
        self,
        rows: DataFrame,
        step: Step | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        manifest = self._current()
        if not manifest.has_taken(step):
            self._swap(
                manifest, partitions, rows.withColumn("draft", lit(_NO_DRAFT)), step
            )

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying `change` to its rows. Open drafts are left unchanged."""
        manifest = self._current()
        draft_leaves = [
            leaf for leaf in manifest.folders if leaf.draft in manifest.open_drafts()
        ]
        finalized_df = self._rows(manifest).where(
            ~col("draft").isin(manifest.open_drafts())
        )
        new_leaves = self._write(
            change(finalized_df.drop("draft")).withColumn("draft", lit(_NO_DRAFT))
        )
        manifest.adopted = None
        self._commit(manifest, new_leaves + draft_leaves)

    def forget(self, is_expired: Callable[[str], bool]) -> None:
        """Drop the written partitions whose value satisfies `is_expired`."""
        manifest = self._current()
        retained = [leaf for leaf in manifest.folders if not is_expired(leaf.partition)]
        if retained != manifest.folders:
            self._commit(manifest, retained)

    def _current(self) -> _Manifest:
        manifest = _Manifest(**self._versions.latest()[1])
        manifest.folders = [_LeafPartition(*leaf) for leaf in manifest.folders]
        return manifest

    def _typed(self, rows: DataFrame, *more: str) -> DataFrame:
        casts = (
            f"CAST({c.name} AS {c.dataType.simpleString()}) {c.name}"
            for c in self.schema
        )
        return rows.selectExpr(*casts, *more)

    def _scan(self, leaves: list[_LeafPartition]) -> DataFrame:
        root, name = self._data.path, self.division.name
        paths = [
            f"{root}/{leaf.part}/{name}={leaf.partition}/draft={leaf.draft}"
            for leaf in leaves
        ]
        reader = self.spark.read.schema(self._stored_schema).option("basePath", root)
        df = (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self._stored_schema)
        )
        return df.select(*self.schema.names, "draft")

    def _rows(
        self, manifest: _Manifest, partitions: Collection[str] | None = None
    ) -> DataFrame:
        partition = self.division.partition()
        replaced = manifest.replaced_in_adopted
        if partitions is None:
            df = self._scan(manifest.folders)
            predicate = ~partition.isin(replaced)
        else:
            df = self._scan(
                [leaf for leaf in manifest.folders if leaf.partition in partitions]
            )
            predicate = partition.isin(set(partitions) - set(replaced))
        if not manifest.adopted:
            return df
        external_df = (
            self.spark.read.schema(self.schema)
            .parquet(manifest.adopted)
            .where(predicate)
        )
        return df.union(external_df.withColumn("draft", lit(_NO_DRAFT)))

    def _write(self, rows: DataFrame, generation: int = 0) -> list[_LeafPartition]:
        part = self._data.new_name(f"part={generation}")
        name = self.division.name
        output_df = self._typed(rows, "draft").withColumn(name, expr(self.division.sql))
        writer = output_df.write.partitionBy(name, "draft")
        writer.parquet(f"{self._data.path}/{part}", compression=COMPACT_CODEC)
        folders = (
            path.split("/")[-2:] for path in self._data.matching(f"{part}/*=*/draft=*")
        )
        leaves = [
            _LeafPartition(
                part, *(segment.split("=")[1] for segment in folder), generation
            )
            for folder in folders
        ]
        if not leaves:
            self._data.release(part)
        return leaves

    def _merged(
        self, leaves: list[_LeafPartition], open_drafts: list[str]
    ) -> list[_LeafPartition]:
        """Compact `leaves` into fewer directories. Each row is rewritten once per generation."""
        finalized = [leaf for leaf in leaves if leaf.draft not in open_drafts]
        counts = Counter((leaf.partition, leaf.generation) for leaf in finalized)
        to_compact = [
            leaf
            for leaf in finalized
            if counts[leaf.partition, leaf.generation] >= FOLDERS_PER_MERGE
        ]
        for generation in {leaf.generation for leaf in to_compact}:
            df = self._scan(
                [leaf for leaf in to_compact if leaf.generation == generation]
            )
            df = df.hint("rebalance").withColumn("draft", lit(_NO_DRAFT))
            leaves = leaves + self._write(df, generation + 1)
        return [leaf for leaf in leaves if leaf not in to_compact]

    def _swap(
        self,
        manifest: _Manifest,
        partitions: Collection[str] | None,
        rows: DataFrame,
        step: Step | None,
    ) -> None:
        draft = when(col("draft").isin(manifest.open_drafts()), col("draft")).otherwise(
            _NO_DRAFT
        )
        new_leaves = self._write(rows.withColumn("draft", draft))
        if partitions is None:
            manifest.adopted = None
            return self._commit(manifest, new_leaves, step)
        if manifest.adopted:
            manifest.replaced_in_adopted = sorted(
                {*manifest.replaced_in_adopted, *partitions}
            )
        retained = [
            leaf for leaf in manifest.folders if leaf.partition not in partitions
        ]
        self._commit(manifest, retained + new_leaves, step)

    def _commit(
        self,
        manifest: _Manifest,
        folders: list[_LeafPartition],
        step: Step | None = None,
    ) -> None:
        obsolete_parts = {leaf.part for leaf in manifest.folders} - {
            leaf.part for leaf in folders
        }
        manifest.version, manifest.folders = manifest.version + 1, folders
        if step:
            manifest.steps[step.job] = (step.number, step.open_draft)
        self._versions.write(manifest.version, asdict(manifest))
        if obsolete_parts:
            # Defer cleanup of this run's directories by one change so active readers can finish.
            for part in self._retired:
                self._data.release(part)
            self._retired = obsolete_parts
