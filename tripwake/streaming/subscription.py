"""Checkpointed topic subscriptions.

A topic is a directory of Parquet files written in arrival order, or any streaming DataFrame
with the same columns. Offsets are stored in a Structured Streaming checkpoint, so a restarted
consumer resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripwake.schemas import MESSAGE_SCHEMA
from tripwake.sources.tables import has_too_few_partitions, table_path
from tripwake.storage.files import ManagedDirectory, get_stable_job_id
from tripwake.storage.scratch import scratch_scope
from tripwake.storage.table import Step, Table

_PROGRESS_POLL_SECONDS = 2


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings for a consumer.

    `every`: trigger interval in seconds. If set, the query runs until stopped; by default it
    terminates after processing the backlog.
    `files_per_batch`: maximum number of topic files per micro-batch.
    """

    every: float | None = None
    files_per_batch: int | None = None


def counted(stream: DataFrame) -> DataFrame:
    """Add a row count metric, reported in progress events and returned by `Subscription.run`."""
    return stream.observe("counted", count("*").alias("n_rows"))


def _recent_batch_row_counts(query: StreamingQuery) -> dict[int, int]:
    return {
        progress.batchId: progress.observedMetrics["counted"].n_rows
        for progress in query.recentProgress
        if progress.numInputRows and "counted" in progress.observedMetrics
    }


@dataclass
class Subscription:
    """A consumer's subscription to `topic`, with its checkpoint and recovery data under `state`."""

    spark: SparkSession
    topic: str | DataFrame
    state: str
    pace: Pace = Pace()

    @cached_property
    def job(self) -> str:
        return get_stable_job_id(self.spark, self.state)

    def stream(
        self, schema: str = MESSAGE_SCHEMA, spread_by: str | None = None
    ) -> DataFrame:
        """Read the topic as a stream.

        Set `spread_by` to a unique column to repartition small batches across all cores.
        """
        if isinstance(self.topic, DataFrame):
            return self.topic
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        df = reader.parquet(self._pattern())
        if spread_by and self._has_small_batches(schema):
            return df.repartition(self.spark.sparkContext.defaultParallelism, spread_by)
        return df

    def _pattern(self) -> str:
        """Return the topic path, using a glob for a single file, which Spark cannot stream directly."""
        if not ManagedDirectory(self.spark, self.topic).is_file():
            return self.topic
        return f"{self.topic[:-1]}[{self.topic[-1]}]"

    def _has_small_batches(self, schema: str) -> bool:
        return has_too_few_partitions(
            self.spark.read.schema(schema).parquet(self.topic)
        )

    def run(
        self, writer: DataStreamWriter, when_idle: Callable[[], None] | None = None
    ) -> int:
        """Run a streaming write with the configured trigger and return the `counted` row total.

        `when_idle` is called every few seconds while the stream waits for data.
        """
        if self.pace.every:
            writer = writer.trigger(
                processingTime=f"{round(1000 * self.pace.every)} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start(checkpointLocation=f"{self.state}/position")
        counts: dict[int, int] = {}
        try:
            while not query.awaitTermination(_PROGRESS_POLL_SECONDS):
                counts |= _recent_batch_row_counts(query)
                if when_idle and query.status["message"].startswith("Waiting"):
                    when_idle()
        finally:
            query.stop()
        return sum((counts | _recent_batch_row_counts(query)).values())

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, Step], object],
        mode: str = "append",
        when_idle: Callable[[], None] | None = None,
    ) -> int:
        """Call `handler` on each micro-batch. The last batch may be replayed after a restart."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch, Step(self.job, batch_id))

        return self.run(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch), when_idle
        )

    def write_to(self, table: Table, stream: DataFrame) -> Table:
        """Append a stream to a table or, if the table has a key, upsert its updates."""
        mode, write = (
            ("update", table.upsert) if table.key else ("append", table.append)
        )

        def write_batch(batch: DataFrame, step: Step) -> None:
            if table.has_taken(step):
                # Already committed, but the streaming state only advances if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                write(batch, step)

        self.for_each_batch(stream, write_batch, mode=mode)
        return table


def subscribe_to_table(
    spark: SparkSession, data_dir: str, name: str, out_dir: str, trigger: Pace = Pace()
) -> Subscription:
    """Create a subscription to an input table, storing its state under `out_dir`."""
    return Subscription(spark, table_path(data_dir, name), f"{out_dir}/state", trigger)
