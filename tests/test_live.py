"""Tests that streaming results are unaffected by micro-batch boundaries and batch replays."""

from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    at,
    split_into_chunks,
    append_stream_file,
    messages,
    reading,
    stop_event,
    write_tables,
)
from tests.side_by_side import run_selected
from tripwake.plans import live
from tripwake.plans.sql import statement
from tripwake.storage.table import Table
from tripwake.streaming.feed_join import late_messages_table
from tripwake.streaming.subscription import Pace, Subscription

TOPICS = {
    "stream_ingest_counters": ["breadcrumb_messages", "stop_messages"],
    "stream_redelivery_filter": ["breadcrumb_messages"],
    "stream_latest_position": ["breadcrumb_messages"],
    "stream_live_speeds": ["staged_readings"],
    "stream_cell_speed_windows": ["breadcrumb"],
    "stream_vehicle_sessions": ["staged_readings"],
    "stream_stop_reading_join": ["breadcrumb_messages", "stop_messages"],
    "stream_delay_alerts": ["stop_visits"],
}


def fail_once_after_second_batch(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the second batch after its writes but before Spark commits it, forcing a replay."""
    original = Subscription.for_each_batch
    failed_steps = set()

    def for_each_batch(self, stream, handle, **options):
        def handle_then_fail(batch_df, step):
            handle(batch_df, step)
            if step.number == 1 and step not in failed_steps:
                failed_steps.add(step)
                raise RuntimeError("failure made up for the test")

        return original(self, stream, handle_then_fail, **options)

    monkeypatch.setattr(Subscription, "for_each_batch", for_each_batch)


@pytest.fixture(scope="class")
def restarted_tables(request, spark, odd_rows, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restart(name: str):
        def consume_chunks(*chunk_indices: int):
            for index, topic in product(chunk_indices, TOPICS[name]):
                append_stream_file(
                    root / name, topic, split_into_chunks(odd_rows[topic], 3)[index]
                )
            plan = getattr(live, name)
            return plan(
                spark, f"{root}/{name}", f"{root}/{name}/out", Pace(files_per_batch=1)
            )

        with pytest.raises(StreamingQueryException, match="made up"):
            consume_chunks(0, 1)
        return consume_chunks(2)

    with pytest.MonkeyPatch.context() as monkeypatch:
        fail_once_after_second_batch(monkeypatch)
        yield from run_selected(request, run_with_restart)


class TestRestarts:
    @pytest.mark.parametrize("name", TOPICS)
    def test_chunked_stream_matches_sql_after_restart(
        self, restarted_tables, odd_dir, name
    ):
        assert_matches_sql(restarted_tables[name].result(), statement(name), odd_dir)


def test_dropped_duplicate_refreshes_ttl_and_expired_payloads_are_evicted(
    spark, tmp_path
):
    rows = messages((0, "a"), (1, "b"), (3600, "a"), (7200, "a"), (10_800.5, "a"))
    for chunk in split_into_chunks(rows, 3):
        append_stream_file(tmp_path, "breadcrumb_messages", chunk)
    deduplicated_df = live.stream_redelivery_filter(
        spark, str(tmp_path), f"{tmp_path}/out", Pace(files_per_batch=1)
    )
    assert_same_rows(deduplicated_df.select("message_id"), [(1,), (2,), (5,)])
    state_table = Table(
        spark, f"{tmp_path}/out/state/recent", "received_at timestamp_ntz"
    )
    assert state_table.read().collect() == [(at(10_800.5),)]


@pytest.mark.parametrize("start", [0, -2e9])
def test_one_hour_join_window_is_inclusive_even_before_epoch(spark, tmp_path, start):
    data_dir = write_tables(
        tmp_path,
        stop_messages=messages((start, stop_event())),
        breadcrumb_messages=messages(
            *((start + s, reading()) for s in (-3600.5, -3600, 3600, 3600.5))
        ),
    )
    joined_df = live.stream_stop_reading_join(spark, data_dir)
    assert_same_rows(joined_df.select("reading_message_id"), [(2,), (3,)])


def test_late_reading_merges_two_stored_sessions(spark, tmp_path):
    session_sizes = []
    for times in ([1000, 2200], [1600, 400]):
        rows = [
            {"seq": t, "vehicle_id": 1, "act_time": t, "opd_date": "08MAR2024:00:00:00"}
            for t in times
        ]
        append_stream_file(tmp_path, "staged_readings", rows)
        sessions_df = live.stream_vehicle_sessions(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        session_sizes.append([row.n_readings for row in sessions_df.collect()])
    assert session_sizes == [[1, 1], [4]]


def test_join_keeps_all_matches_with_overlapping_files_and_skewed_key(
    spark, odd_rows, odd_dir, tmp_path, tiny_limits
):
    for offset, topic in product(range(3), TOPICS["stream_stop_reading_join"]):
        append_stream_file(tmp_path, topic, odd_rows[topic][offset::3])
    trigger = Pace(files_per_batch=1)
    joined_df = live.stream_stop_reading_join(
        spark, str(tmp_path), pace=trigger, slack_seconds=0
    )
    assert_matches_sql(joined_df, statement("stream_stop_reading_join"), odd_dir)


def test_join_evicts_expired_state_and_records_late_messages(spark, tmp_path):
    for first_id, times in {1: [0, 90_000], 3: [1, 90_001]}.items():
        readings = messages(
            *((seconds, reading()) for seconds in times), first_id=first_id
        )
        events = messages(
            *((seconds, stop_event()) for seconds in times if first_id == 1)
        )
        append_stream_file(tmp_path, "breadcrumb_messages", readings)
        topic = append_stream_file(tmp_path, "stop_messages", events)
        joined_df = live.stream_stop_reading_join(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(
        joined_df.select("stop_message_id", "reading_message_id"),
        [(1, 1), (2, 2), (2, 4)],
    )
    late_table = late_messages_table(
        Subscription(spark, topic, f"{tmp_path}/out/state")
    )
    assert late_table.read().collect() == [("breadcrumb", 3, at(1))]
