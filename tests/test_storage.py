"""Test tables, scratch storage, the archive and warehouse maintenance."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import frame
from tripwake.jobs import maintenance
from tripwake.plans import upkeep
from tripwake.plans.sql import statement
from tripwake.storage import table as table_module
from tripwake.storage.files import ManagedDirectory, VersionedDocument
from tripwake.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from tripwake.storage.staging import archive_readings, read_archived_readings
from tripwake.storage.table import PartitionSpec, Step, Table
from tripwake.storage.warehouse import Warehouse

SCHEMA = "k int, v string"
BY_KEY = PartitionSpec.by_range("k", bits=0)


def test_appends_upserts_and_deletes(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["k"], BY_KEY)
    assert table.read().collect() == []
    table.append(
        spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], SCHEMA)
    )
    snapshot_df = table.read()
    table.upsert(
        spark.createDataFrame([(1, "e")], SCHEMA), keys=spark.range(3).toDF("k")
    )
    table.append(spark.createDataFrame([(1, "f")], SCHEMA))
    assert_same_rows(table.read(), [(1, "e"), (1, "f"), (None, "d")])
    assert snapshot_df.count() == 4


def test_upsert_rewrites_only_affected_partitions_and_read_needs_no_join(
    spark, tmp_path
):
    spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA).write.parquet(
        f"{tmp_path}/history"
    )
    table = Table(spark, f"{tmp_path}/table", SCHEMA, ["k"], BY_KEY)
    table.adopt(f"{tmp_path}/history")
    table.append(spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA))
    files_before = set(table.read().inputFiles())
    table.upsert(spark.createDataFrame([(2, "e")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "e"), (3, "d")])
    assert all(
        "slot=2" in file for file in files_before ^ set(table.read().inputFiles())
    )
    assert "Join" not in table.read()._jdf.queryExecution().toString()


def test_append_is_idempotent_per_step_and_compacts_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 3)
    table = Table(spark, str(tmp_path), SCHEMA)
    for step_no in (*range(20), 7):
        table.append(spark.sql(f"SELECT {step_no} AS k, '' AS v"), Step("job", step_no))
    assert_same_rows(table.read().select("k"), zip(range(20)))
    assert (
        len(table.read().inputFiles()) <= 6 and len(list(tmp_path.glob("data/*"))) <= 12
    )


def test_provisional_flush_is_replaceable_after_compaction_upsert_and_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 1)
    table = Table(spark, str(tmp_path), SCHEMA, ["k"])
    flush_schema = f"{SCHEMA}, flush_no int"
    first_step, second_step = (
        Step("job", step_no, ((8, "draft"),), "draft") for step_no in range(2)
    )
    table.append(
        spark.createDataFrame([(1, "a", 7), (2, "b", 8)], flush_schema), first_step
    )
    table.append(spark.createDataFrame([(3, "c")], SCHEMA))
    table.upsert(spark.createDataFrame([(3, "d")], SCHEMA))
    table.rewrite(lambda df: df.selectExpr("k", "upper(v) AS v"))
    table.append(spark.createDataFrame([(4, "e", 8)], flush_schema), second_step)
    assert_same_rows(table.read(), [(1, "A"), (3, "D"), (4, "e")])


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            table.read().selectExpr(
                "k", "raise_error('failure made up for the test') AS v"
            )
        )
    assert table.read().collect() == [(1, "a")]


def test_concurrent_write_conflict_fails_second_commit_without_data_loss(
    spark, tmp_path
):
    table, concurrent_table = (
        Table(spark, str(tmp_path), SCHEMA, key=["k"]) for _ in range(2)
    )
    table.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    updates_df = spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA)
    with pytest.raises(FileExistsError, match="another job"):
        table.rewrite(lambda df: concurrent_table.upsert(updates_df) or df)
    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (3, "d")])


def test_writing_existing_document_version_fails(spark, tmp_path):
    VersionedDocument(spark, str(tmp_path)).write(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        VersionedDocument(spark, str(tmp_path)).write(1, {"by": "second"})
    assert VersionedDocument(spark, str(tmp_path)).latest() == (1, {"by": "first"})


def test_managed_directory_deletes_only_files_it_created(spark, tmp_path):
    Path(tmp_path, "theirs").write_text("kept")
    directory = ManagedDirectory(spark, str(tmp_path))
    directory.create_text("ours", "dropped")
    directory.release("theirs")
    directory.release_all()
    assert directory.names() == ["theirs"]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(1), "inside").inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scoped_file.exists() and outer_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_archive_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    # Synthetic strings covering CSV parsing edge cases.
    texts = [
        None,
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "a\nb",
        "a\rb",
        "\r\n",
        "\n\n",
        "#",
        "null",
        "é\t",
        "\0",
    ]
    numbers = [None, 5e-324, 0.1 + 0.2, 1.7976931348623157e308, float("-inf")]
    rows = [
        {"seq": 1, "opd_date": text, "meters": number}
        for text in texts
        for number in numbers
    ]
    archive_readings(frame(spark, "staged_readings", rows), str(tmp_path))
    restored = (
        read_archived_readings(spark, str(tmp_path))
        .select("opd_date", "meters")
        .collect()
    )
    assert sorted(map(tuple, restored), key=repr) == sorted(
        ((r["opd_date"], r["meters"]) for r in rows), key=repr
    )


@pytest.mark.parametrize(
    "name", ["warehouse_setup_job", "whole_trip_rebuild", "staging_archive_restore"]
)
def test_maintenance_job_is_idempotent(spark, odd_dir, tmp_path, name):
    getattr(upkeep, name)(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        getattr(upkeep, name)(spark, odd_dir, str(tmp_path)), statement(name), odd_dir
    )


def test_insert_missing_trips_inserts_nothing_on_rerun(spark, odd_dir, tmp_path):
    first_run_rows = upkeep.insert_missing_trips(
        spark, odd_dir, str(tmp_path)
    ).collect()
    rerun_df = upkeep.insert_missing_trips(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, [(*row[:-1], False) for row in first_run_rows])


def test_compaction_removes_nothing_on_rerun(spark, odd_dir, tmp_path):
    first_run_rows = upkeep.compact_breadcrumbs(spark, odd_dir, str(tmp_path)).collect()
    rerun_df = upkeep.compact_breadcrumbs(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        rerun_df,
        [
            (row[0], row.rows_after, 0, row.rows_after, row.n_trips)
            for row in first_run_rows
        ],
    )
    assert list(tmp_path.glob("warehouse/breadcrumb/data/*/reading_date=2024-03-10"))


def test_initialize_warehouse_enforces_trip_key_constraints(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [{"trip_id": trip_id} for trip_id in (1, 2, 2, None)]
    outcomes_df = maintenance.initialize_warehouse(
        warehouse, *(frame(spark, name, rows) for name in warehouse.tables())
    )
    assert_same_rows(
        outcomes_df,
        [
            ("trip", "loaded", 1),
            ("trip", "bad_key", 3),
            ("breadcrumb", "loaded", 2),
            ("breadcrumb", "unknown_trip", 2),
            ("stopevent", "loaded", 4),
        ],
    )


def test_only_latest_rebuilt_trip_is_flagged_after_multiple_rebuilds(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 1)
    warehouse = Warehouse(spark, str(tmp_path))
    for trip_id in range(4):
        staged_row = dict(
            seq=1, event_no_trip=trip_id, act_time=5, opd_date="08MAR2024:00:00:00"
        )
        result_df = maintenance.rebuild_trips(
            warehouse, frame(spark, "staged_readings", [staged_row])
        )
    assert_same_rows(
        result_df.select("trip_id", "rebuilt"), [(n, n == 3) for n in range(4)]
    )
