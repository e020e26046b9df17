"""Test trip repairs from the archive and quarantine against hand-calculated speeds."""

import pytest

from tests.compare import assert_same_rows
from tests.outages import InjectedFailure, fail_once_after
from tests.rows import append_stream_file, frame, messages, reading
from tripwake.jobs import repairs
from tripwake.jobs.validation import validate_reading_messages, write_validation_results
from tripwake.storage.warehouse import Warehouse
from tripwake.streaming.reading_loader import ReadingLoader
from tripwake.streaming.subscription import Subscription

DAY_BEFORE = "07MAR2024:00:00:00"


def loaded(spark, base_dir, *payloads) -> Warehouse:
    topic = append_stream_file(base_dir, "breadcrumb_messages", messages(*payloads))
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")
    subscription = Subscription(spark, topic, f"{base_dir}/state")
    ReadingLoader(subscription, warehouse, f"{base_dir}/archive").run()
    return warehouse


def collect_ordered_values(warehouse: Warehouse, column: str) -> list:
    return [
        row[column]
        for row in warehouse.breadcrumb.read().orderBy("tstamp", column).collect()
    ]


def test_trip_split_across_flushes_is_rebuilt_in_arrival_order(spark, tmp_path):
    warehouse = loaded(
        spark,
        tmp_path,
        (0, reading(METERS=100, ACT_TIME=30_000)),
        (1000.000002, reading(METERS=900, ACT_TIME=30_020, GPS_LATITUDE=None)),
        (1000.000001, reading(METERS=300, ACT_TIME=30_020, GPS_LATITUDE=None)),
    )
    assert collect_ordered_values(warehouse, "speed") == [None, 0.0, 0.0]
    for _ in range(2):
        repairs.rebuild_from_archive(warehouse, f"{tmp_path}/archive")
        assert collect_ordered_values(warehouse, "speed") == [10.0, 0.0, 10.0]
        assert collect_ordered_values(warehouse, "latitude") == [45.5] * 3
    loaded(spark, tmp_path, (1001, reading(METERS=1000, ACT_TIME=30_040)))
    assert collect_ordered_values(warehouse, "speed") == [10.0, 0.0, 0.0, 5.0]


def test_replay_inserts_misdated_reading_in_timestamp_order(
    spark, tmp_path, monkeypatch
):
    warehouse = loaded(
        spark,
        tmp_path,
        reading(METERS=100, ACT_TIME=30_000),
        reading(METERS=160, ACT_TIME=86_400 + 30_020, OPD_DATE=DAY_BEFORE),
        reading(METERS=300, ACT_TIME=30_040),
        reading(METERS=7, OPD_DATE=DAY_BEFORE, GPS_LATITUDE=None, GPS_LONGITUDE=None),
        "broken on purpose",
    )
    fail_once_after(monkeypatch, Warehouse, "insert_trips")
    with pytest.raises(InjectedFailure):
        repairs.replay_misdated(warehouse, f"{tmp_path}/archive")
    for _ in range(2):
        repairs.replay_misdated(warehouse, f"{tmp_path}/archive")
        assert collect_ordered_values(warehouse, "speed") == [3.0, 3.0, 7.0]
    assert_same_rows(
        repairs.get_quarantined_readings(warehouse).select(
            "message_id", "reason", "replayed"
        ),
        [
            (2, "other_date", "ok"),
            (4, "other_date", "no_position"),
            (5, "malformed", None),
        ],
    )


def test_rewriting_validation_results_removes_stale_rejects(spark, tmp_path):
    for payload, outcome in {
        "broken on purpose": "rejected",
        reading(): "accepted",
    }.items():
        validated_df = validate_reading_messages(
            frame(spark, "breadcrumb_messages", messages(payload))
        )
        assert write_validation_results(validated_df, str(tmp_path)).select(
            "outcome"
        ).collect() == [(outcome,)]
