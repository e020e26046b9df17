"""Test that loader output is unaffected by batch boundaries, restarts and failures."""

import gzip
import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.outages import InjectedFailure, fail_once_after
from tests.rows import (
    START,
    at,
    split_into_chunks,
    append_stream_file,
    messages,
    reading,
    stop_event,
    write_tables,
)
from tests.side_by_side import run_selected
from tripwake.operators.stop_rules import StopRules
from tripwake.plans import loads
from tripwake.plans.sql import statement
from tripwake.schemas import READING_FIELDS
from tripwake.storage.outputs import read_journal
from tripwake.storage.staging import read_archived_readings
from tripwake.storage.table import Table
from tripwake.storage.warehouse import VIEW_NAME, Warehouse
from tripwake.streaming import receivers
from tripwake.streaming.reading_loader import ReadingLoader
from tripwake.streaming.stop_loaders import StopEventLoader, TripEnricher
from tripwake.streaming.subscription import Pace, Subscription

TOPICS = {
    "breadcrumb_load_job": "breadcrumb_messages",
    "breadcrumb_load_single_day_job": "breadcrumb_messages",
    "breadcrumb_load_unchecked_job": "breadcrumb_messages",
    "stop_event_load_job": "stop_messages",
    "trip_enrich_job": "stop_messages",
    "stop_visit_load_job": "stop_messages",
}


@pytest.fixture(scope="module")
def restarted_loads(request, spark, odd_rows, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(name: str):
        job = getattr(loads, name)
        topic = TOPICS[name]
        job_dir = root / name
        other_tables = {
            table: rows for table, rows in odd_rows.items() if table != topic
        }
        data_dir = write_tables(job_dir, **other_tables)
        first, second, last = split_into_chunks(odd_rows[topic], 3)
        for chunk in (first[:1], [], first[1:], second):
            append_stream_file(job_dir, topic, chunk)
        job(spark, data_dir, f"{job_dir}/out", Pace(files_per_batch=1))
        append_stream_file(job_dir, topic, last)
        job(spark, data_dir, f"{job_dir}/out")
        return job(spark, data_dir, f"{job_dir}/out")

    yield from run_selected(request, run_with_restarts)


@pytest.mark.parametrize("name", TOPICS)
def test_batching_and_restarts_do_not_change_output(restarted_loads, odd_dir, name):
    assert_matches_sql(restarted_loads[name].result(), statement(name), odd_dir)


def test_daily_job_recovers_from_partial_flush_and_failure_at_each_stage(
    spark, odd_rows, odd_dir, tmp_path, monkeypatch
):
    history = {table: odd_rows[table] for table in ("trip", "breadcrumb", "stopevent")}
    data_dir = write_tables(tmp_path / "in", **history)
    remaining_rows = {}
    for topic, fraction in {"breadcrumb_messages": 0.9, "stop_messages": 0.3}.items():
        rows = odd_rows[topic]
        periods = [(row["received_at"] - START).total_seconds() // 10 for row in rows]
        split_index = next(
            n
            for n in range(int(fraction * len(rows)), 0, -1)
            if periods[n - 1] == periods[n]
        )
        append_stream_file(tmp_path / "in", topic, rows[:split_index])
        remaining_rows[topic] = rows[split_index:]
    loads.feeds_to_warehouse_job(spark, data_dir, str(tmp_path))
    for topic, rows in remaining_rows.items():
        append_stream_file(tmp_path / "in", topic, rows)

    monkeypatch.setattr("tripwake.storage.table.FOLDERS_PER_MERGE", 1)
    fail_once_after(monkeypatch, Table, "append")
    for subscriber in (ReadingLoader, StopEventLoader, TripEnricher):
        fail_once_after(monkeypatch, subscriber, "load")
    for _ in range(4):
        with pytest.raises(InjectedFailure):
            loads.feeds_to_warehouse_job(spark, data_dir, str(tmp_path))
    result = loads.feeds_to_warehouse_job(spark, data_dir, str(tmp_path))
    assert_matches_sql(result, statement("feeds_to_warehouse_job"), odd_dir)
    assert spark.table(VIEW_NAME).count() == sum(
        row.n_view_rows for row in result.collect()
    )

    verdicts = run_sql(statement("breadcrumb_verdicts"), odd_dir).to_pylist()
    rejected = [tuple(row.values()) for row in verdicts if row["reason"] != "ok"]
    quarantine = spark.read.parquet(f"{tmp_path}/warehouse/quarantine/readings")
    assert_same_rows(quarantine.select("message_id", "flush_no", "reason"), rejected)
    assert read_archived_readings(spark, f"{tmp_path}/archive/readings").count() == len(
        verdicts
    ) - len(rejected)
    with gzip.open(
        next(tmp_path.glob("archive/readings/archive_date=2024-03-10/*/*.csv.gz")), "rt"
    ) as file:
        assert file.readline() == ",".join(READING_FIELDS) + ",RECEIVED_AT,MESSAGE_ID\n"

    n_events = run_sql(statement("stop_event_load_job"), odd_dir).num_rows
    journal = read_journal(spark, f"{tmp_path}/archive/stop_journal").collect()
    assert len([json.loads(row.line_text) for row in journal]) == n_events
    assert (
        spark.read.csv(f"{tmp_path}/archive/stop_events", header=True).count()
        == n_events
    )
    assert not list(tmp_path.glob("state/*/staging/*"))


def test_trips_are_committed_before_their_readings(spark, tmp_path, monkeypatch):
    topic = append_stream_file(
        tmp_path, "breadcrumb_messages", messages(reading(VEHICLE_ID=None), reading())
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    fail_once_after(monkeypatch, warehouse.trip, "append")
    with pytest.raises(InjectedFailure):
        ReadingLoader(Subscription(spark, topic, f"{tmp_path}/state"), warehouse).run()
    assert warehouse.breadcrumb.read().isEmpty()
    totals = ReadingLoader(
        Subscription(spark, topic, f"{tmp_path}/state"), warehouse
    ).run()
    assert totals == {"received": 2, "accepted": 2, "accepted_without_position": 0}
    assert warehouse.trip.read().collect() == [(1, None, None, None, None)]


def load_stop_events(
    warehouse: Warehouse, base_dir: Path, batch: list[dict]
) -> dict[str, int]:
    topic = append_stream_file(base_dir, "stop_messages", batch)
    subscription = Subscription(warehouse.spark, topic, f"{base_dir}/state")
    return StopEventLoader(
        subscription, warehouse, f"{base_dir}/archive", f"{base_dir}/journal"
    ).run()


def test_late_message_for_loaded_flush_is_not_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for message_id, seconds in enumerate([0, 5000, 1, 5001]):
        batch = messages((seconds, stop_event()), first_id=message_id)
        totals = load_stop_events(warehouse, tmp_path, batch)
    assert warehouse.stopevent.read().collect() == [(3, 20, "Out", "Weekday", 1)] * 4
    assert totals == {"received": 4, "accepted": 4}
    assert not list(tmp_path.glob("state/inbox/batch*"))


def test_flush_service_key_persists_across_runs(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for message_id, code in enumerate("WSW"):
        batch = messages(
            (message_id, stop_event(service_key=code)), first_id=message_id
        )
        totals = load_stop_events(warehouse, tmp_path, batch)
    assert warehouse.stopevent.read().collect() == [(3, 20, "Out", "Weekday", 1)] * 2
    assert totals == {"received": 3, "accepted": 2}
    quarantine = spark.read.parquet(warehouse.quarantine("stop_events"))
    assert quarantine.select("message_id", "reason").collect() == [
        (1, "other_service_key")
    ]
    assert read_journal(spark, f"{tmp_path}/journal").count() == 2


def test_old_trip_id_scans_only_one_extra_partition(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def load_readings(seconds: int, *slots: int) -> dict[str, int]:
        payloads = ((seconds, reading(EVENT_NO_TRIP=slot << 18)) for slot in slots)
        topic = append_stream_file(
            tmp_path, "breadcrumb_messages", messages(*payloads, first_id=seconds)
        )
        return ReadingLoader(
            Subscription(spark, topic, f"{tmp_path}/state"), warehouse
        ).run()

    load_readings(0, *range(40))
    original_read_near = Table.read_near
    scanned_partitions = []

    def spy_read_near(table, df):
        pruned = original_read_near(table, df)
        scanned_partitions.append(
            {Path(file).parents[1].name for file in pruned.inputFiles()}
        )
        return pruned

    monkeypatch.setattr(Table, "read_near", spy_read_near)
    assert (
        load_readings(5000, 1, 39, 40)["accepted"]
        == warehouse.trip.read().count()
        == 41
    )
    assert scanned_partitions == [{"slot=1", "slot=39"}, set()]


def test_flush_without_accepted_events_skips_table_and_archive(spark, tmp_path):
    topic = append_stream_file(
        tmp_path, "stop_messages", messages(stop_event(direction="2"))
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    subscription = Subscription(spark, topic, f"{tmp_path}/state")
    totals = StopEventLoader(
        subscription, warehouse, f"{tmp_path}/archive", f"{tmp_path}/journal"
    ).run()
    assert totals == {"received": 1, "accepted": 0}
    assert not warehouse.stopevent.exists() and not Path(tmp_path, "archive").exists()


def test_journal_resumes_from_drain_checkpoint(spark, tmp_path):
    topic = append_stream_file(
        tmp_path, "breadcrumb_messages", messages("discard me", (5, "discard me"))
    )
    subscription = Subscription(spark, topic, f"{tmp_path}/out/state")
    assert receivers.drain(subscription, f"{tmp_path}/out/drained").collect() == [
        (3, 2, at(0), at(5))
    ]
    append_stream_file(
        tmp_path,
        "breadcrumb_messages",
        messages("\ufeffa", " é\r\n  ", "", "", first_id=3),
    )
    assert receivers.journal(subscription, f"{tmp_path}/out/journal") == 4
    lines = read_journal(spark, f"{tmp_path}/out/journal").select("line_text")
    assert_same_rows(lines, [("\ufeffa",), (" é    ",), ("",), ("",)])
    assert not any(
        b"discard me" in path.read_bytes()
        for path in tmp_path.glob("out/**/*")
        if path.is_file()
    )


def test_raw_message_append_resumes_from_drain_checkpoint(spark, tmp_path):
    topic = append_stream_file(tmp_path, "breadcrumb_messages", messages("discard me"))
    receivers.drain(
        Subscription(spark, topic, f"{tmp_path}/state"), f"{tmp_path}/drained"
    )
    append_stream_file(tmp_path, "breadcrumb_messages", messages("keep me", first_id=2))
    table = receivers.append_raw_messages(
        Subscription(spark, topic, f"{tmp_path}/state"), f"{tmp_path}/table"
    )
    assert table.read().collect() == [(2, at(0), 3, "keep me")]


def test_single_line_journal_files_preserve_bom_and_empty_line(spark, tmp_path):
    topic = append_stream_file(
        tmp_path, "breadcrumb_messages", messages("\ufeffa", (86_400, ""))
    )
    receivers.journal(
        Subscription(spark, topic, f"{tmp_path}/state"), f"{tmp_path}/journal"
    )
    lines = read_journal(spark, f"{tmp_path}/journal").select("line_text")
    assert_same_rows(lines, [("\ufeffa",), ("",)])


def test_running_loader_flushes_when_topic_is_idle(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def wait_for_events(count: int) -> None:
        deadline = time.monotonic() + 120
        while warehouse.stopevent.read().count() < count:
            assert time.monotonic() < deadline
            time.sleep(0.5)

    topic = append_stream_file(tmp_path, "stop_messages", messages(stop_event()))
    subscription = Subscription(spark, topic, f"{tmp_path}/state", Pace(every=0.2))
    rules = StopRules(flush_seconds=1, route_required=False)
    loader = StopEventLoader(
        subscription, warehouse, f"{tmp_path}/archive", f"{tmp_path}/journal", rules
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(loader.run)
        try:
            wait_for_events(1)
            append_stream_file(
                tmp_path, "stop_messages", messages((60, stop_event()), first_id=2)
            )
            wait_for_events(2)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result() == {"received": 2, "accepted": 2}
