"""Tests that exports are incremental and respect the target's constraints."""

from unittest.mock import MagicMock

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.outages import InjectedFailure, fail_once_after
from tests.rows import at, frame
from tripwake.jobs.export import Exporter, RecordingTarget
from tripwake.plans import loads
from tripwake.plans.sql import statement
from tripwake.storage.jdbc import JdbcTarget
from tripwake.storage.table import Step
from tripwake.storage.warehouse import Warehouse


def test_export_defers_orphan_rows_and_sends_each_row_once(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    target = RecordingTarget(spark, f"{tmp_path}/sent")
    exporter = Exporter(warehouse, target, f"{tmp_path}/state")
    duplicate = {"trip_id": 1, "tstamp": at(0), "speed": float("nan")}
    orphan = {"trip_id": 2, "tstamp": at(86_400)}
    warehouse.trip.append(
        frame(spark, "trip", [{"trip_id": 1}, {"trip_id": 2, "direction": "Up"}])
    )
    warehouse.breadcrumb.append(
        frame(spark, "breadcrumb", [duplicate, duplicate, orphan, {}])
    )
    warehouse.stopevent.append(
        frame(spark, "stopevent", [{"direction": "far too long"}])
    )

    fail_once_after(monkeypatch, RecordingTarget, "send")
    with pytest.raises(InjectedFailure):
        exporter.run()
    assert target.sent.read().select("table_name").collect() == [("trip",)]
    assert exporter.run() == {"breadcrumb": 3, "trip": 1}
    assert_same_rows(
        exporter.held_back().select("table_name", "reason"),
        [
            ("trip", "bad_direction"),
            ("breadcrumb", "unknown_trip"),
            ("stopevent", "too_long"),
        ],
    )

    warehouse.trip.upsert(
        frame(spark, "trip", [{"trip_id": 1, "route_id": 5}, {"trip_id": 2}])
    )
    warehouse.breadcrumb.append(frame(spark, "breadcrumb", [duplicate]))
    assert exporter.run() == {"breadcrumb": 2, "trip": 2}
    assert_same_rows(
        target.sent.read()
        .where("run_no = 2")
        .select("table_name", "action", "trip_id"),
        [("trip", "update", 1), ("trip", "insert", 2)]
        + [("breadcrumb", "insert", 1), ("breadcrumb", "insert", 2)],
    )
    assert exporter.held_back().select("reason").collect() == [("too_long",)]
    warehouse.breadcrumb.rewrite(lambda df: df.distinct())
    assert exporter.run() == {} and target.sent.read().count() == 8


def test_warehouse_export_job_resumes_after_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    for cls, method in [(Warehouse, "insert_trips"), (RecordingTarget, "send")]:
        fail_once_after(monkeypatch, cls, method)
        with pytest.raises(InjectedFailure):
            loads.warehouse_export_job(spark, odd_dir, str(tmp_path))
    exported_df = loads.warehouse_export_job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(exported_df, statement("warehouse_export_job"), odd_dir)


def test_jdbc_send_is_transactional_and_idempotent(spark, monkeypatch):
    # Fake the database with a dict of tables and a mock connection.
    tables, connection = {}, MagicMock()
    monkeypatch.setattr(
        JdbcTarget, "_write", lambda _, df, name, mode: tables.setdefault(name, df)
    )
    monkeypatch.setattr(JdbcTarget, "_read", lambda _, spark, name: tables[name])
    monkeypatch.setattr(JdbcTarget, "_connect", lambda _, spark: connection)
    updates_df = frame(spark, "trip", [{"trip_id": 1}]).selectExpr(
        "'update' AS action", "*"
    )
    for _ in range(2):
        JdbcTarget("jdbc:made-up", {}).send("trip", updates_df, Step("job", 1))
        tables["tripwake_steps"] = spark.sql("SELECT 'job-00000001' AS step")
    calls = connection.createStatement.return_value.executeUpdate.call_args_list
    sql_prefixes = [" ".join(call.args[0].split()[:3]) for call in calls]
    assert sql_prefixes == [
        "INSERT INTO trip",
        "UPDATE trip SET",
        "INSERT INTO tripwake_steps",
    ]
    connection.commit.assert_called_once()
