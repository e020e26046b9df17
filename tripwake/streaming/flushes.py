"""Buffer a stream and load it in flushes.

A flush is all messages received in one tumbling window. Some rules and fills apply per flush, so
loading micro-batches as they arrive would make results depend on their boundaries. Instead, each
micro-batch is decoded into an inbox, and multiple flushes are loaded by one set of Spark jobs:
when the backlog is drained or, for a long-running subscriber, when a later window has started.

The latest flush may be incomplete. It is still loaded when the backlog is drained or the topic
goes idle, but as a draft: its messages are retained, and if more arrive for that window, the
entire flush is reloaded and overwrites the draft's output.
"""

from __future__ import annotations

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections import Counter
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from tripwake.functions.columns import alias_columns
from tripwake.session import run_in_parallel
from tripwake.storage.files import COMPACT_CODEC, ManagedDirectory, VersionedDocument
from tripwake.storage.scratch import scratch_scope
from tripwake.storage.table import Step
from tripwake.streaming.subscription import Subscription

log = logging.getLogger(__name__)

# Maps a metric name to (matching rows in the load, matching rows in its open draft).
Counts = dict[str, tuple[int, int]]


class RowCounter:
    """Counts rows as they are written, which avoids a separate Spark job."""

    def __init__(self, rows: DataFrame, step: Step, **conditions: Column):
        in_draft = step.draft_name("") == lit(step.open_draft)
        counts = {name: count_if(cond) for name, cond in conditions.items()}
        counts |= {
            f"_{name}": count_if(cond & in_draft) for name, cond in conditions.items()
        }
        self._names = list(conditions)
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *alias_columns(counts))

    def counts(self) -> Counts:
        """Return the observed counts. Call only after `rows` has been written."""
        metrics = self._observation.get
        return {name: (metrics[name], metrics[f"_{name}"]) for name in self._names}


@dataclass
class _FlushCheckpoint:
    """Subscriber progress. `waiting` and `loading` map inbox directories to inclusive flush ranges.

    `draft` holds the possibly incomplete `flush`, its `name`, the inbox `folder` that retains its
    messages, and the `counts` it added to the totals. `drafts` lists the drafts being written.
    """

    last_batch: int = -1
    waiting: dict[str, tuple[int, int]] = field(default_factory=dict)
    loading: dict[str, tuple[int, int]] = field(default_factory=dict)
    drafts: list[tuple[int, str]] = field(default_factory=list)
    draft: dict = field(default_factory=dict)
    n_loads: int = 0
    counts: dict[str, int] = field(default_factory=dict)


class FlushingSubscriber(ABC):
    """A subscriber that writes each flush to its sinks in full and exactly once.

    A load's inputs are checkpointed before it starts. An interrupted load is retried with the
    same rows and the same step, which sinks skip or overwrite if they have already written it.
    """

    def __init__(self, subscription: Subscription, flush_seconds: int):
        self.subscription = subscription
        self.flush_seconds = flush_seconds
        self.spark = subscription.spark
        self.staging = f"{subscription.state}/staging"
        self._inbox = ManagedDirectory(self.spark, f"{subscription.state}/inbox")
        self._record = VersionedDocument(self.spark, f"{subscription.state}/progress")
        self._version, content = self._record.latest()
        self._progress = _FlushCheckpoint(**content)

    @abstractmethod
    def screen(self, messages_df: DataFrame) -> DataFrame:
        """Decode a stream of messages, adding at least `flush_no`."""

    @abstractmethod
    def load(self, decoded_df: DataFrame, step: Step) -> Counts:
        """Load the messages of entire flushes and return the counts from a `RowCounter`."""

    def run(self) -> dict[str, int]:
        """Consume the topic and return this subscriber's cumulative counts across all runs."""
        trigger_interval = self.subscription.pace.every
        stream_df = self.screen(self.subscription.stream(spread_by="message_id"))
        self._finish_load(stream_df.schema)
        lock, last_batch_time = threading.Lock(), time.monotonic()

        def process_batch(batch_df: DataFrame, step: Step) -> None:
            nonlocal last_batch_time
            with lock:
                self._put_in_inbox(batch_df, step.number)
                if trigger_interval:
                    self._load_waiting(stream_df.schema, with_newest=False)
                last_batch_time = time.monotonic()

        def flush_if_idle() -> None:
            with lock:
                if (
                    time.monotonic() - last_batch_time
                    > self.flush_seconds + trigger_interval
                ):
                    self._load_waiting(stream_df.schema, with_newest=True)

        if trigger_interval:
            self.subscription.for_each_batch(
                stream_df, process_batch, when_idle=flush_if_idle
            )
        else:
            self.subscription.for_each_batch(stream_df, process_batch)
            self._load_waiting(stream_df.schema, with_newest=True)
        return self._progress.counts

    def _put_in_inbox(self, batch_df: DataFrame, batch_no: int) -> None:
        if batch_no <= self._progress.last_batch:
            return
        dir_name = self._inbox.new_name(f"batch-{batch_no:08d}")
        observation = Observation()
        metrics = {
            "n": F.count("*"),
            "first": F.min("flush_no"),
            "last": F.max("flush_no"),
        }
        writer = batch_df.observe(observation, *alias_columns(metrics)).write
        writer.parquet(f"{self._inbox.path}/{dir_name}", compression=COMPACT_CODEC)
        if observation.get["n"]:
            self._progress.waiting[dir_name] = (
                observation.get["first"],
                observation.get["last"],
            )
        else:
            self._inbox.release(dir_name)
        self._progress.last_batch = batch_no
        self._save({"received": observation.get["n"]})

    def _load_waiting(self, schema: StructType, with_newest: bool) -> None:
        checkpoint = self._progress
        pending = checkpoint.waiting.items()
        prev_draft = checkpoint.draft
        latest_flush = max((last for _, (_, last) in pending), default=0)
        cutoff = latest_flush if with_newest else latest_flush - 1
        ready = {
            name: (first, min(last, cutoff))
            for name, (first, last) in pending
            if first <= cutoff
        }
        if not ready:
            return
        drafts, count_adjustments = {}, {}
        if prev_draft and any(
            first <= prev_draft["flush"] <= last for first, last in ready.values()
        ):
            ready[prev_draft["folder"]] = (prev_draft["flush"], prev_draft["flush"])
            drafts[prev_draft["flush"]] = prev_draft["name"]
            count_adjustments = {
                name: -count for name, count in prev_draft["counts"].items()
            }
        if not prev_draft or prev_draft["flush"] <= cutoff:
            checkpoint.draft = {}
            if with_newest:
                name = f"{Step(self.subscription.job, checkpoint.n_loads)}-last"
                checkpoint.draft = {
                    "flush": latest_flush,
                    "name": drafts.setdefault(latest_flush, name),
                }
        checkpoint.loading, checkpoint.drafts = ready, list(drafts.items())
        checkpoint.waiting = {
            name: (last, last) for name, (_, last) in pending if last > cutoff
        }
        self._save(count_adjustments)
        if (
            prev_draft
            and prev_draft is not checkpoint.draft
            and prev_draft["folder"] not in ready
        ):
            self._inbox.release(prev_draft["folder"])
        self._finish_load(schema)

    def _finish_load(self, schema: StructType) -> None:
        checkpoint = self._progress
        loading, draft = checkpoint.loading, checkpoint.draft
        if not loading:
            return
        paths_by_range: dict[tuple[int, int], list[str]] = {}
        for name, flush_range in loading.items():
            paths_by_range.setdefault(tuple(flush_range), []).append(
                f"{self._inbox.path}/{name}"
            )
        dfs = (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .where(col("flush_no").between(*flush_range))
            for flush_range, paths in paths_by_range.items()
        )
        decoded_df = reduce(DataFrame.union, dfs)
        drafts = tuple(map(tuple, checkpoint.drafts))
        step = Step(
            self.subscription.job, checkpoint.n_loads, drafts, draft.get("name")
        )
        draft_dir = (
            self._inbox.new_name("draft") if draft and "folder" not in draft else None
        )

        def save_draft_messages() -> None:
            if draft_dir:
                draft_df = decoded_df.where(col("flush_no") == draft["flush"])
                draft_df.write.parquet(f"{self._inbox.path}/{draft_dir}")

        with scratch_scope(self.spark):
            counts, _ = run_in_parallel(
                self.spark, lambda: self.load(decoded_df, step), save_draft_messages
            )
        if draft_dir:
            draft |= {
                "folder": draft_dir,
                "counts": {name: n for name, (_, n) in counts.items()},
            }
        checkpoint.loading, checkpoint.drafts = {}, []
        checkpoint.n_loads += 1
        self._save({name: n for name, (n, _) in counts.items()})
        for name in loading.keys() - checkpoint.waiting.keys():
            self._inbox.release(name)
        log.info("%s so far: %s", type(self).__name__, checkpoint.counts)

    def _save(self, counts: dict[str, int]) -> None:
        totals = Counter(self._progress.counts)
        totals.update(counts)
        self._progress.counts = dict(totals)
        self._version += 1
        self._record.write(self._version, asdict(self._progress))
