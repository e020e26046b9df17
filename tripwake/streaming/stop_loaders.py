"""Stop event subscribers that load events into the warehouse and enrich trips."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripwake.functions.clock import as_date
from tripwake.operators import stop_rules
from tripwake.operators.reading_rules import OK
from tripwake.operators.stop_rules import (
    FOR_ENRICHING,
    FOR_LOADING,
    STOPEVENT_COLUMNS,
    StopRules,
)
from tripwake.session import run_in_parallel
from tripwake.storage.outputs import write_journal, write_quarantine
from tripwake.storage.scratch import cached
from tripwake.storage.staging import archive, staged
from tripwake.storage.table import Step
from tripwake.storage.warehouse import Warehouse
from tripwake.streaming.flushes import Counts, FlushingSubscriber, RowCounter
from tripwake.streaming.subscription import Subscription


class _StopSubscriber(FlushingSubscriber):
    """Validate stop events, quarantine rejected rows and stage accepted rows for `store`."""

    quarantine_name: str

    def __init__(
        self,
        subscription: Subscription,
        warehouse: Warehouse,
        archive: str,
        rules: StopRules,
        journal: str | None = None,
    ):
        super().__init__(subscription, rules.flush_seconds)
        self.warehouse = warehouse
        self.archive = archive
        self.rules = rules
        self.journal = journal

    @abstractmethod
    def store(self, events: DataFrame, step: Step) -> None:
        """Apply staged events to the warehouse and archive them."""

    def screen(self, messages: DataFrame) -> DataFrame:
        return stop_rules.screen(messages, self.rules)

    def load(self, screened: DataFrame, step: Step) -> Counts:
        validated = stop_rules.judge(screened)
        accepted = validated.where(col("reason") == OK)
        rejected = validated.where(col("reason") != OK)
        quarantine = self.warehouse.quarantine(self.quarantine_name)
        actions = [
            lambda: self._stage_and_store(accepted, step),
            lambda: write_quarantine(rejected, quarantine, step),
        ]
        if self.journal:
            actions.append(lambda: write_journal(accepted, self.journal, step))
        return run_in_parallel(self.spark, *actions)[0]

    def _stage_and_store(self, accepted: DataFrame, step: Step) -> Counts:
        row_counter = RowCounter(
            stop_rules.to_stop_events(accepted, self.rules), step, accepted=lit(True)
        )
        with staged(row_counter.rows, self.staging) as events:
            if row_counter.counts()["accepted"][0]:
                self.store(events, step)
        return row_counter.counts()

    def _archive(self, events: DataFrame, step: Step) -> None:
        archive(events, STOPEVENT_COLUMNS, as_date("received_at"), self.archive, step)


class StopEventLoader(_StopSubscriber):
    """Append accepted events to the stopevent table and write their payloads to `journal`."""

    quarantine_name = "stop_events"

    def __init__(
        self,
        subscription: Subscription,
        warehouse: Warehouse,
        archive: str,
        journal: str,
        rules: StopRules = FOR_LOADING,
    ):
        super().__init__(subscription, warehouse, archive, rules, journal)

    def store(self, events: DataFrame, step: Step) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.warehouse.stopevent.append(events, step),
            lambda: self._archive(events, step),
        )


class TripEnricher(_StopSubscriber):
    """Update matching trips with the route, service key and direction from accepted events."""

    quarantine_name = "trip_updates"

    def __init__(
        self,
        subscription: Subscription,
        warehouse: Warehouse,
        archive: str,
        rules: StopRules = FOR_ENRICHING,
    ):
        super().__init__(subscription, warehouse, archive, rules)

    def store(self, events: DataFrame, step: Step) -> None:
        with cached(stop_rules.backfill_from_later_events(events)) as backfilled:
            run_in_parallel(
                self.spark,
                lambda: self.warehouse.enrich_trips(backfilled, step),
                lambda: self._archive(backfilled, step),
            )
