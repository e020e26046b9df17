"""Tests that loads and exports write compact files and avoid unnecessary shuffles."""

import gzip

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import frame, messages, reading, stop_event, write_tables
from tripwake.jobs.maintenance import validate_readings
from tripwake.operators import reading_rules
from tripwake.operators.joins import prefilter_by_keys
from tripwake.plans import loads
from tripwake.session import BROADCAST_ROWS
from tripwake.storage.scratch import materialize
from tripwake.storage.staging import staged


def test_staged_rows_are_gzipped_csv_with_header(spark, tmp_path):
    with staged(spark.range(2, numPartitions=1), str(tmp_path)) as staged_df:
        (file,) = tmp_path.rglob("part-*")
        assert gzip.decompress(file.read_bytes()) == b"id\n0\n1\n"
        assert staged_df.collect() == [(0,), (1,)]


def test_export_uses_zstd_and_keeps_no_row_data_in_change_log(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        breadcrumb_messages=messages(reading()),
        stop_messages=messages(stop_event()),
    )
    assert loads.warehouse_export_job(spark, data_dir, f"{tmp_path}/out").count() == 3
    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("out/**/draft=*/*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    log_files = tmp_path.glob("out/export_state/changes/**/*.parquet")
    assert {tuple(pq.read_schema(file).names) for file in log_files} == {
        ("run_no", "table_name")
    }


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, set_limit):
    set_limit(BROADCAST_ROWS, 50)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS a", "id % 3 AS b", "id")
    kept_ids = {
        row.id
        for row in prefilter_by_keys(df, df.where("id < 200").drop("id")).collect()
    }
    assert kept_ids >= set(range(200)) and len(kept_ids) < 500


@pytest.mark.parametrize("limit", [1, BROADCAST_ROWS.default])
def test_rejections_match_non_ok_verdicts(spark, set_limit, limit):
    set_limit(BROADCAST_ROWS, limit)
    # The malformed payload is synthetic.
    rows = messages(*(reading(METERS=n % 60 - 1) for n in range(100)), "{")
    rows += [rows[5], rows[70], rows[6] | {"message_id": None, "received_at": None}]
    screened_df = materialize(
        reading_rules.screen(frame(spark, "breadcrumb_messages", rows)), "all"
    )
    validated_df = reading_rules.assign_verdicts(
        materialize(reading_rules.deduplicate_readings(screened_df), "firsts")
    )
    expected_df = reading_rules.verdicts(screened_df, validated_df).where(
        "reason != 'ok'"
    )
    rejected_df = reading_rules.rejections(screened_df, validated_df).select(
        expected_df.columns
    )
    assert_same_rows(rejected_df, [tuple(row) for row in expected_df.collect()])


def test_validate_readings_avoids_shuffle_with_large_trip_table(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    readings_df = frame(session, "breadcrumb", [{"trip_id": 1}, {"trip_id": 2}, {}])
    validated_df = validate_readings(
        readings_df, frame(session, "trip", [{"trip_id": 1}])
    )
    validated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(
        validated_df.select("trip_id", "reason"),
        [(1, None), (2, "unknown_trip"), (None, None)],
    )
