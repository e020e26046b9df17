"""Subscriber that loads GPS readings into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripwake.operators import reading_rules
from tripwake.operators.reading_rules import (
    OK,
    READING_DEDUP_KEYS,
    STANDARD,
    ReadingRules,
)
from tripwake.operators.trajectory import rebuild_breadcrumbs
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS, READING_COLUMNS, to_ddl
from tripwake.session import run_in_parallel
from tripwake.storage.files import COMPACT_CODEC, VersionedDocument
from tripwake.storage.outputs import write_quarantine
from tripwake.storage.scratch import materialize
from tripwake.storage.staging import archive_readings, staged
from tripwake.storage.table import Step, Table
from tripwake.storage.warehouse import Warehouse, partition_by_trip_range
from tripwake.streaming.flushes import Counts, FlushingSubscriber, RowCounter
from tripwake.streaming.subscription import Subscription

# Deduplication state: each reading's key and the step or draft that first processed it.
_DEDUP_STATE_SCHEMA = to_ddl(
    {name: READING_COLUMNS[name] for name in READING_DEDUP_KEYS} | {"seen_by": "string"}
)


class ReadingLoader(FlushingSubscriber):
    """Validate readings, rebuild each flush's trips and append them to the breadcrumb table.

    Rejected messages are quarantined. Accepted readings are staged as CSV and loaded from there.
    If `archive` is set, they are also archived by service day, compressed with `codec`. A trip
    is inserted before any of its readings. `unknown_position` is the fill value for unresolved
    coordinates; it defaults to null because a numeric sentinel would look like a real location.
    """

    def __init__(
        self,
        subscription: Subscription,
        warehouse: Warehouse,
        archive: str | None = None,
        rules: ReadingRules = STANDARD,
        codec: str = "gzip",
        unknown_position: float | None = None,
    ):
        super().__init__(subscription, rules.flush_seconds)
        self.warehouse = warehouse
        self.archive = archive
        self.rules = rules
        self.codec = codec
        self.unknown_position = unknown_position
        partition_spec = partition_by_trip_range("event_no_trip")
        self._seen = Table(
            self.spark,
            f"{subscription.state}/seen",
            _DEDUP_STATE_SCHEMA,
            division=partition_spec,
        )
        self._service_day = VersionedDocument(
            self.spark, f"{subscription.state}/service_day"
        )

    def screen(self, messages: DataFrame) -> DataFrame:
        return reading_rules.screen(messages, self.rules)

    def load(self, screened: DataFrame, step: Step) -> Counts:
        if self.rules.checked:
            deduplicated = self._first_copies(screened, step)
            validated = reading_rules.assign_verdicts(
                deduplicated, self.rules, self._held_date(deduplicated)
            )
        else:
            validated = screened.fillna({"reason": OK})
        actions = [
            lambda: self._load_accepted(validated.where(col("reason") == OK), step),
            lambda: self._quarantine(screened, validated, step),
        ]
        if self.rules.checked:
            state_updates = deduplicated.withColumn(
                "seen_by", step.draft_name(str(step))
            )
            actions.append(lambda: self._seen.append(state_updates, step))
        return run_in_parallel(self.spark, *actions)[0]

    def _first_copies(self, screened: DataFrame, step: Step) -> DataFrame:
        """Deduplicate readings across loads, ignoring state from earlier attempts at these flushes."""
        attempt_ids = [str(step), *(name for _, name in step.drafts)]
        seen_keys = self._seen.read_near(screened).where(
            ~col("seen_by").isin(attempt_ids)
        )
        deduplicated = reading_rules.deduplicate_readings(screened, seen_keys)
        return materialize(deduplicated, "firsts", codec=COMPACT_CODEC)

    def _held_date(self, readings: DataFrame) -> str | None:
        """Persist and return the stream's first operation date in a single-day run, else None."""
        if self.rules.one_date_per != "stream":
            return None
        date = self._service_day.latest()[1].get("date")
        if date is None and (date := reading_rules.first_date(readings)):
            self._service_day.write(1, {"date": date})
        return date

    def _quarantine(
        self, screened: DataFrame, validated: DataFrame, step: Step
    ) -> None:
        if self.rules.checked:
            rejected = reading_rules.rejections(screened, validated)
        else:
            rejected = validated.where(col("reason") != OK)
        write_quarantine(rejected, self.warehouse.quarantine("readings"), step)

    def _load_accepted(self, accepted: DataFrame, step: Step) -> Counts:
        row_counter = RowCounter(
            accepted.select(*READING_COLUMNS, "flush_no", *ARRIVAL_ORDER_COLUMNS),
            step,
            accepted=lit(True),
            accepted_without_position=reading_rules.no_position(),
        )
        with staged(row_counter.rows, self.staging) as readings:
            if row_counter.counts()["accepted"][0]:
                run_in_parallel(
                    self.spark,
                    lambda: self._write_warehouse(readings, step),
                    lambda: self._write_archive(readings, step),
                )
        return row_counter.counts()

    def _write_warehouse(self, readings: DataFrame, step: Step) -> None:
        _, breadcrumbs = run_in_parallel(
            self.spark,
            lambda: self.warehouse.insert_trips(readings, ARRIVAL_ORDER_COLUMNS, step),
            lambda: rebuild_breadcrumbs(
                readings,
                within=["flush_no"],
                arrival=ARRIVAL_ORDER_COLUMNS,
                keep=["flush_no"],
            ),
        )
        if self.unknown_position is not None:
            breadcrumbs = breadcrumbs.fillna(
                self.unknown_position, ["latitude", "longitude"]
            )
        self.warehouse.breadcrumb.append(breadcrumbs, step)

    def _write_archive(self, readings: DataFrame, step: Step) -> None:
        if self.archive:
            archive_readings(
                readings, self.archive, step, self.codec, with_arrival=True
            )
