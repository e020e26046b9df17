"""Check sketch error bounds on inputs too large for the sketches to represent exactly."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.rows import is_located
from tripwake.analytics import sketches
from tripwake.plans import maps


@pytest.fixture(scope="module")
def many_readings(spark):
    """Generate readings: half in a few cells of decreasing frequency, half across 50,000 others."""
    cell_expr = "if(id % 2 = 0, floor(pow(id / 2e5, 3) * 150), 200 + id div 2 % 50000)"
    return spark.range(200_000).selectExpr(
        "timestampadd(SECOND, id, timestamp_ntz '2024-03-01') AS tstamp",
        f"45.3001D + ({cell_expr}) div 250 / 2000 AS latitude",
        f"-122.9999D + ({cell_expr}) % 250 / 2000 AS longitude",
        "pow(pmod(hash(id), 1000) / 1500, 2) AS speed",
        "id % 30011 AS trip_id",
    )


def get_grid_cell(row, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row["latitude"] * cells_per_degree), math.floor(
        row["longitude"] * cells_per_degree
    )


def test_speed_quantiles(spark, many_readings):
    trip_df = spark.range(30_000).selectExpr(
        "id AS trip_id", "nullif(id % 3, 2) AS route_id"
    )
    joined_pdf = many_readings.join(trip_df, "trip_id").dropna().toPandas()
    estimates = sketches.speed_quantiles(many_readings, trip_df).collect()
    assert len(estimates) == 15
    for route_id, pct, n_readings, speed in estimates:
        speeds = (
            joined_pdf.speed
            if route_id is None
            else joined_pdf.speed[joined_pdf.route_id == route_id]
        )
        assert n_readings == len(speeds)
        assert (speeds < speed).mean() <= (pct + 1) / 100 and (
            speeds <= speed
        ).mean() >= (pct - 1) / 100


def test_distinct_trip_estimates_are_within_tolerance_and_ignore_duplicates(
    many_readings,
):
    def estimate_trip_counts(df) -> dict:
        estimates_df = sketches.distinct_trips(
            sketches.daily_trip_sketches(df, cells_per_degree=10)
        )
        return {tuple(row[:3]): row.approx_trips for row in estimates_df.collect()}

    exact_trip_ids = defaultdict(set)
    for row in many_readings.toArrow().to_pylist():
        for day in (row["tstamp"].date(), None):
            exact_trip_ids[*get_grid_cell(row, 10), day].add(row["trip_id"])
    approx_counts = estimate_trip_counts(many_readings)
    assert approx_counts == pytest.approx(
        {key: len(ids) for key, ids in exact_trip_ids.items()}, rel=0.05, abs=2
    )
    assert (
        estimate_trip_counts(many_readings.union(many_readings).repartition(3))
        == approx_counts
    )


def test_distinct_trips_from_stored_sketches(spark, odd_rows, odd_dir, tmp_path):
    trip_ids = defaultdict(list)
    for row in filter(is_located, odd_rows["breadcrumb"]):
        for day in (row["tstamp"].date(), None):
            trip_ids[*get_grid_cell(row, 100), day].append(row["trip_id"])
    result_df = maps.approx_distinct_trips_per_cell(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        result_df, [(*key, len(ids), len(set(ids))) for key, ids in trip_ids.items()]
    )
    assert list(tmp_path.glob("trip_sketches/reading_date=2024-03-10"))


def test_frequent_halt_cells(many_readings):
    exact_counts = Counter(
        get_grid_cell(row, 2000) for row in many_readings.toArrow().to_pylist()
    )
    rows = sketches.frequent_halt_cells(many_readings).collect()
    approx_counts = {(row.cell_y, row.cell_x): row.approx_count for row in rows}
    assert {row.n_halted for row in rows} == {200_000}
    assert {
        cell for cell, n in exact_counts.items() if n >= 1000
    } <= approx_counts.keys()
    assert all(
        exact_counts[cell] >= 800 and abs(n - exact_counts[cell]) <= 200
        for cell, n in approx_counts.items()
    )


def test_point_sample_keeps_up_to_ten_distinct_rows_per_cell(spark, odd_rows, odd_dir):
    rows_by_cell = defaultdict(set)
    for row in filter(is_located, odd_rows["breadcrumb"]):
        if row["speed"] is not None and math.isfinite(row["speed"]):
            rows_by_cell[get_grid_cell(row, 500)].add(
                (row["trip_id"], *list(row.values())[:4])
            )
    sample = maps.map_point_sample(spark, odd_dir).collect()
    assert Counter(row[5:7] for row in set(sample)) == {
        cell: min(len(rows), 10) for cell, rows in rows_by_cell.items()
    }
    assert all(row[:5] in rows_by_cell[row[5:7]] for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, rows_by_cell.values()))
    )


def test_point_sample_is_uniform_and_deterministic(spark):
    df = spark.range(50_000).selectExpr(
        "timestampadd(SECOND, id, timestamp_ntz '2024-03-01') AS tstamp",
        "45.5D AS latitude",
        "-123.999D + id % 500 / 500 AS longitude",
        "1D AS speed",
        "id AS trip_id",
    )
    sampled_ids = sorted(row.trip_id for row in sketches.point_sample(df).collect())
    assert abs(np.mean(sampled_ids) / 50_000 - 0.5) < 1 / math.sqrt(len(sampled_ids))
    assert (
        sorted(
            row.trip_id for row in sketches.point_sample(df.repartition(5)).collect()
        )
        == sampled_ids
    )
