"""Exactly-once item processing for batch jobs, across interruptions and reruns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripwake.storage.files import (
    COMPACT_CODEC,
    ManagedDirectory,
    VersionedDocument,
    get_stable_job_id,
)
from tripwake.storage.table import PartitionSpec, Step, Table


class Worklist:
    """Tracks a job's processed `items`, each with the 1-based `run_no` that processed it.

    A run stages its items before processing them. An interrupted run is retried with the same
    items and the same step, which sinks skip or overwrite if they have already written it.
    After processing, `items` retains the columns in the `remembered` schema (all by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        division: PartitionSpec = PartitionSpec(),
        remembered: str | None = None,
    ):
        items_schema = f"run_no int, {remembered or schema}"
        self.items = Table(spark, f"{path}/items", items_schema, division=division)
        self._schema = StructType.fromDDL(f"run_no int, {schema}")
        self._job = get_stable_job_id(spark, path)
        self._taken = ManagedDirectory(spark, f"{path}/taken")
        self._progress = VersionedDocument(spark, f"{path}/progress")

    def run(
        self,
        find_new_items: Callable[[], DataFrame],
        process: Callable[[DataFrame, Step], None],
    ) -> DataFrame:
        """Resume any interrupted run, then process the items returned by `find_new_items`.

        Returns the items processed by this call, as stored in `items`.
        """
        checkpoint = self._progress.latest()[1]
        run_no = checkpoint.get("run_no", 0)
        resumed = bool(checkpoint.get("taken"))
        if resumed:
            self._handle(checkpoint["taken"], run_no, process)

        dir_name = self._taken.new_name("items")
        new_items_df = (
            find_new_items().withColumn("run_no", lit(run_no + 1)).to(self._schema)
        )
        new_items_df.write.parquet(
            f"{self._taken.path}/{dir_name}", compression=COMPACT_CODEC
        )
        if not self._read(dir_name).isEmpty():
            self._progress.update({"run_no": run_no + 1, "taken": dir_name})
            self._handle(dir_name, run_no + 1, process)
        elif not resumed:
            self._progress.update({"run_no": run_no + 1})
        self._taken.release(dir_name)
        return self.items.read().where(col("run_no") > run_no - resumed)

    def n_finished(self) -> int:
        checkpoint = self._progress.latest()[1]
        return checkpoint.get("run_no", 0) - bool(checkpoint.get("taken"))

    def _read(self, dir_name: str) -> DataFrame:
        return self.items.spark.read.schema(self._schema).parquet(
            f"{self._taken.path}/{dir_name}"
        )

    def _handle(
        self, dir_name: str, run_no: int, process: Callable[[DataFrame, Step], None]
    ) -> None:
        items_df = self._read(dir_name)
        step = Step(self._job, run_no)
        process(items_df, step)
        self.items.append(items_df, step)
        self._progress.update({"taken": None})
