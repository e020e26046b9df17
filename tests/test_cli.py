"""End-to-end CLI tests, from raw API responses through the warehouse to GeoJSON export."""

import json

import pytest

from tests.compare import assert_matches_sql
from tests.rows import append_stream_file, messages, reading, stop_event
from tripwake.cli import main
from tripwake.plans.catalog import PLANS
from tripwake.plans.sql import statement
from tripwake.storage.warehouse import Warehouse


@pytest.fixture
def command(spark, capsys):
    def run(command_line: str, *extra_args: str) -> str:
        main([*command_line.split(), *extra_args])
        return capsys.readouterr().out

    return run


def test_plans_command_lists_all_plans(command):
    assert [line.split()[0] for line in command("plans").splitlines()] == list(PLANS)


def test_run_saves_plan_output_and_rejects_unsupported_option(
    spark, command, sample_dir, tmp_path
):
    command(f"run speed_grid --data {sample_dir} --save {tmp_path}/grid")
    assert (
        spark.read.parquet(f"{tmp_path}/grid").count()
        == PLANS["speed_grid"](spark, sample_dir).count()
    )
    with pytest.raises(SystemExit, match="takes no out_dir"):
        command(f"run speed_grid --data {sample_dir} --out {tmp_path}")


def test_publish_load_and_query_end_to_end(spark, command, sample_dir, tmp_path):
    def publish(topic: str, table: str) -> int:
        source_args = (
            f"--source {sample_dir}/{table}.parquet --fleet {sample_dir}/fleet.parquet"
        )
        path_args = f"--target {tmp_path}/{topic} --failures {tmp_path}/failed/{topic}"
        path_args += f" --state {tmp_path}/sent/{topic}"
        return json.loads(command(f"publish-{topic} {source_args} {path_args}"))[
            "published"
        ]

    n_readings = publish("readings", "breadcrumb_responses")
    n_events = publish("stop-events", "stop_pages")
    warehouse = f"--warehouse {tmp_path}/warehouse"
    topics = f"--readings {tmp_path}/readings --stop-events {tmp_path}/stop-events"
    totals = json.loads(
        command(
            f"daily {topics} {warehouse} --archive {tmp_path}/archive --state {tmp_path}/state"
        )
    )
    assert (totals["readings"]["received"], totals["stop_events"]["received"]) == (
        n_readings,
        n_events,
    )
    command(
        f"query {warehouse} --save {tmp_path}/answer",
        "SELECT 1 AS one FROM breadcrumb JOIN trip USING (trip_id)",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/answer").count()
        == totals["readings"]["accepted"]
        > 0
    )


def test_loads_json_lines_with_individual_commands(spark, command, tmp_path):
    def load(name: str, *lines: str, more: str = "") -> dict:
        (tmp_path / name).mkdir()
        (tmp_path / name / "messages.json").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        source_args = (
            f"--source {tmp_path}/{name} --json-lines --state {tmp_path}/state/{name}"
        )
        return json.loads(command(f"{name} {source_args} {path_args} {more}"))

    path_args = f"--warehouse {tmp_path}/warehouse --archive {tmp_path}/archive"
    misdated = reading(
        METERS=400, OPD_DATE="07MAR2024:00:00:00", ACT_TIME=86_400 + 30040
    )
    totals = load(
        "load-readings", reading(), reading(METERS=300, ACT_TIME=30020), "", misdated
    )
    assert (totals["received"], totals["accepted"]) == (4, 2)
    load("load-stop-events", stop_event(), more=f"--journal {tmp_path}/journal")
    load("enrich-trips", stop_event(), stop_event(direction="1"))
    command(f"replay-quarantine {path_args}")
    command(f"rebuild-from-archive {path_args}")
    assert "rows_after" in command(f"compact --warehouse {tmp_path}/warehouse")

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    speeds_df = warehouse.breadcrumb.read().orderBy("tstamp").select("speed")
    assert speeds_df.collect() == [(10.0,), (10.0,), (5.0,)]
    assert warehouse.trip.read().collect() == [(1, 20, 3, "Weekday", "Back")]
    assert warehouse.refresh_view().collect() == [(1, 3, 20, "Weekday", "Out")]

    assert (
        load("load-stop-visits", stop_event(location_id="7", stop_time="9"))["accepted"]
        == 1
    )
    assert "2024-03-08" in command(
        f"query --warehouse {tmp_path}/warehouse", "TABLE stop_visits"
    )
    export_cmd = f"export-tables --warehouse {tmp_path}/warehouse --state {tmp_path}/state/export"
    report = json.loads(command(f"{export_cmd} --record {tmp_path}/sent"))
    assert report == {
        "sent": {"breadcrumb": 3, "stopevent": 1, "trip": 1},
        "held_back": {},
    }


def test_snapshot_file_counts_match_table_counts(
    spark, command, odd_rows, odd_dir, tmp_path
):
    for row in odd_rows["vehicle_snapshots"]:
        partition_dir = tmp_path / "files" / f"snapshot_date={row['snapshot_date']}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{row['snapshot_id']}.json").write_text(row["body"])
    source_args = f"--source {tmp_path}/files --fleet {odd_dir}/fleet.parquet"
    command(f"count-snapshots {source_args} --save {tmp_path}/totals")
    totals_df = spark.read.parquet(f"{tmp_path}/totals")
    assert_matches_sql(totals_df, statement("snapshot_count_job"), odd_dir)


def test_journal_skips_drained_messages(command, tmp_path):
    topic = append_stream_file(tmp_path, "breadcrumb_messages", messages("old", "old"))
    stream_args = f"--source {topic} --state {tmp_path}/state"
    assert "n_messages" in command(f"drain {stream_args}")
    append_stream_file(tmp_path, "breadcrumb_messages", messages("new", first_id=3))
    assert json.loads(
        command(f"journal {stream_args} --target {tmp_path}/journal")
    ) == {"received": 1}


def test_rebuild_trips_with_history_matches_sql(spark, command, odd_dir, tmp_path):
    path_args = (
        f"--warehouse {tmp_path}/warehouse --history {odd_dir} --save {tmp_path}/counts"
    )
    command(f"rebuild-trips --source {odd_dir}/staged_readings.parquet {path_args}")
    rebuild_sql = statement("whole_trip_rebuild")
    counts_sql = (
        f"SELECT rebuilt, count(*) AS count FROM ({rebuild_sql}) GROUP BY rebuilt"
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/counts"), counts_sql, odd_dir)


def test_export_geojson_reports_feature_count(command, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "extract.tsv").write_text(
        "x;y;speed\n-122.6;45.5;7\n-122.6;45.5;7.5\n(2 rows)\n"
    )
    report = command(
        f"export-geojson --source {tmp_path}/in --target {tmp_path}/out --separator ;"
    )
    assert json.loads(report) == {"features": 1}
