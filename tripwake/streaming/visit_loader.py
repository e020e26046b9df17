"""Subscriber that loads full stop events as visits for the delay and ridership reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, nullif, struct

from tripwake.functions.clock import as_date, operation_date
from tripwake.functions.columns import first_match
from tripwake.operators import stop_rules
from tripwake.operators.joins import lookup_join
from tripwake.operators.reading_rules import OK
from tripwake.operators.sequences import Sequences, position
from tripwake.schemas import ARRIVAL_ORDER_COLUMNS, STOP_FIELDS, STOP_MESSAGE_FIELDS
from tripwake.session import run_in_parallel
from tripwake.sources.messages import cast_stop_fields
from tripwake.storage.files import VersionedDocument
from tripwake.storage.outputs import write_quarantine
from tripwake.storage.scratch import materialize
from tripwake.storage.table import Step
from tripwake.storage.warehouse import VISIT_KEY, Warehouse
from tripwake.streaming.flushes import Counts, FlushingSubscriber, RowCounter
from tripwake.streaming.subscription import Subscription


def get_service_dates(accepted_readings: DataFrame) -> DataFrame:
    """Return each trip's `service_date`, taken from its first reading in arrival order."""
    trip_dates = accepted_readings.groupBy(col("event_no_trip").alias("trip_id")).agg(
        min_by("opd_date", struct(*ARRIVAL_ORDER_COLUMNS)).alias("opd_date")
    )
    return trip_dates.select(
        "trip_id", as_date(operation_date("opd_date")).alias("service_date")
    )


class VisitLoader(FlushingSubscriber):
    """Upsert the latest accepted event per trip, stop and scheduled time into stop_visits.

    Stop events have no date, so it is looked up in `service_dates`; see `get_service_dates`.
    Rejected events and those missing a date or key column are quarantined. New visits get IDs
    in arrival order, starting above the table's highest existing ID.
    """

    def __init__(
        self, subscription: Subscription, warehouse: Warehouse, service_dates: DataFrame
    ):
        super().__init__(subscription, stop_rules.FOR_ENRICHING.flush_seconds)
        self.visits = warehouse.stop_visits
        self.dates = service_dates
        self.quarantine = warehouse.quarantine("stop_visits")
        self._ids = VersionedDocument(self.spark, f"{subscription.state}/visit_ids")
        if not self._ids.latest()[0]:
            max_visit_id = self.visits.read().agg(F.max("visit_id")).first()[0] or 0
            self._ids.update({"before": max_visit_id, "highest": max_visit_id})

    def loaded_visits(self) -> DataFrame:
        """Return the visits written by this subscriber."""
        return self.visits.read().where(
            col("visit_id") > self._ids.latest()[1]["before"]
        )

    def screen(self, messages: DataFrame) -> DataFrame:
        raw_fields = struct("well_formed", *STOP_MESSAGE_FIELDS).alias("texts")
        return stop_rules.screen(messages, more=[raw_fields])

    def load(self, screened: DataFrame, step: Step) -> Counts:
        row_counter = RowCounter(
            self._verdicts(screened), step, accepted=col("reason") == OK
        )
        validated = materialize(row_counter.rows, "verdicts")
        counts = row_counter.counts()
        is_accepted = col("reason") == OK
        run_in_parallel(
            self.spark,
            lambda: self._store(
                validated.where(is_accepted), counts["accepted"][0], step
            ),
            lambda: write_quarantine(
                validated.where(~is_accepted), self.quarantine, step
            ),
        )
        return counts

    def _verdicts(self, screened: DataFrame) -> DataFrame:
        passthrough_columns = [
            *ARRIVAL_ORDER_COLUMNS,
            "polled_vehicle_id",
            "payload",
            "flush_no",
            "reason",
        ]
        events = cast_stop_fields(
            stop_rules.judge(screened).select(*passthrough_columns, "texts.*")
        )
        schema = self.visits.schema
        events = events.withColumns(
            {name: col(name).try_cast(schema[name].dataType) for name in STOP_FIELDS}
        )
        service_dates = materialize(
            self.dates.join(screened, "trip_id", "left_semi"), "dates"
        )
        null_checks = {
            f"missing_{name}": col(name).isNull()
            for name in (*VISIT_KEY, "service_date")
        }
        reason = coalesce(
            nullif("reason", lit(OK)), first_match(null_checks, otherwise=OK)
        )
        events_with_dates = lookup_join(
            events, service_dates, ["trip_id"], salt_by="message_id"
        )
        return events_with_dates.withColumn("reason", reason)

    def _store(self, accepted: DataFrame, n_accepted: int, step: Step) -> None:
        if not n_accepted or self.visits.has_taken(step):
            return
        # Reserve the IDs first, so an interrupted load leaves a gap rather than causing a collision.
        max_visit_id = self._ids.latest()[1]["highest"]
        self._ids.update({"highest": max_visit_id + n_accepted})
        value_columns = [
            name for name in ("service_date", *STOP_FIELDS) if name not in VISIT_KEY
        ]
        latest = accepted.groupBy(VISIT_KEY).agg(
            F.max(struct(*ARRIVAL_ORDER_COLUMNS, *value_columns)).alias("last")
        )
        visits = materialize(latest.select(*VISIT_KEY, "last.*"), "visits")
        numbered = (
            Sequences.of(visits, [], ARRIVAL_ORDER_COLUMNS).scan(place=position()).rows
        )
        self.visits.upsert(
            numbered.withColumn("visit_id", col("place") + max_visit_id), step
        )
