"""Tests for models against exact solutions, held-out days and synthetic ground truth."""

import math
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import frame, make_visits, point, group_tracks_by_trip
from tripwake.models import (
    cell_profiles,
    dwell,
    forecasts,
    route_inference,
    route_shapes,
    unusual_trips,
)
from tripwake.operators.tracks import speeds_by_cell
from tripwake.operators import clustering
from tripwake.plans import learning
from tripwake.plans.learning import FIRST_FORECAST_DAY
from tripwake.sources.tables import read_table, read_tables

EDGE_CASE_START_DATE = date(2024, 3, 10)


def get_latest_visits(records: list[dict]) -> list[dict]:
    visits = {
        (row["trip_id"], row["stop_time"], row["location_id"]): row for row in records
    }
    return [visits[key] for key in sorted(key for key in visits if None not in key)]


@pytest.mark.parametrize("changes", [{}, {"lift": 0}, {"ons": 2, "offs": 4}])
def test_dwell_model_matches_least_squares_fit(spark, odd_rows, changes):
    records = [row | changes for row in odd_rows["stop_visits"]]
    samples = [
        [1, row["ons"], row["offs"], row["lift"], row["dwell"]]
        for row in get_latest_visits(records)
        if row["dwell"] in range(1, 301)
        and all(row[name] in range(101) for name in ("ons", "offs", "lift"))
    ]
    features = np.array(samples, float)[:, :4]
    targets = np.array(samples, float)[:, 4]
    expected = features @ np.linalg.lstsq(features, targets)[0]
    fit = dwell.fit_dwell_model(frame(spark, "stop_visits", records)).collect()
    assert [(row.term, row.n_visits) for row in fit] == [
        (t, len(samples)) for t in ("intercept", "ons", "offs", "lift")
    ]
    assert features @ [row.coefficient for row in fit] == pytest.approx(expected)
    assert fit[0].rmse == pytest.approx(math.sqrt(np.mean((expected - targets) ** 2)))


def test_delay_forecast_beats_current_delay_baseline(spark, sample_dir):
    pdf = learning.arrival_delay_forecast(spark, sample_dir).toPandas()
    model_mae, baseline_mae = (
        (pdf[name] - pdf.actual_delay).abs().mean()
        for name in ("predicted_delay", "current_delay")
    )
    assert len(pdf) >= 200 and model_mae <= 0.85 * baseline_mae


@pytest.mark.parametrize("first_day", [EDGE_CASE_START_DATE, date(2020, 1, 1)])
def test_delay_forecast_covers_every_visit_with_a_target(
    spark, odd_rows, odd_dir, tiny_limits, first_day
):
    visits = get_latest_visits(odd_rows["stop_visits"])
    expected = [
        (
            visit["visit_id"],
            target["visit_id"],
            visit["arrive_time"] - visit["stop_time"],
            target["arrive_time"] - target["stop_time"],
        )
        for visit, target in zip(visits, visits[5:])
        if visit["trip_id"] == target["trip_id"] and visit["service_date"] >= first_day
        if None not in (visit["arrive_time"], target["arrive_time"])
    ]
    rows = learning.arrival_delay_forecast(spark, odd_dir, first_day).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row.predicted_delay) for row in rows)


def test_speed_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    breadcrumb_df = read_table(spark, sample_dir, "breadcrumb")
    is_train = col("tstamp") < FIRST_FORECAST_DAY
    mean_speed = (
        speeds_by_cell(breadcrumb_df).where(is_train).agg(avg("speed")).first()[0]
    )
    forecast_df = learning.cell_speed_forecast(spark, sample_dir)
    pdf = forecast_df.toPandas()
    model_mae, baseline_mae = (
        np.average((prediction - pdf.actual_speed).abs(), weights=pdf.n_readings)
        for prediction in (pdf.predicted_speed, mean_speed)
    )
    assert len(pdf) >= 200 and model_mae <= 0.9 * baseline_mae

    perturbed_df = breadcrumb_df.withColumn(
        "speed", col("speed") * when(is_train, 1).otherwise(3)
    )
    rerun_df = forecasts.cell_speed_forecast(perturbed_df, FIRST_FORECAST_DAY)
    assert_same_rows(
        rerun_df.drop("actual_speed"), forecast_df.drop("actual_speed").collect()
    )


def test_speed_forecast_covers_every_cell_and_hour(spark, odd_dir):
    forecast_df = learning.cell_speed_forecast(spark, odd_dir, EDGE_CASE_START_DATE)
    expected_sql = f"""
        SELECT floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
               date_trunc('hour', tstamp) AS hour_start, count(*) AS n_readings,
               avg(speed) AS actual_speed
        FROM breadcrumb
        WHERE latitude BETWEEN 45.2 AND 45.7 AND longitude BETWEEN -124 AND -122
          AND isfinite(speed) AND speed >= 0 AND tstamp >= '{EDGE_CASE_START_DATE}'
        GROUP BY ALL"""
    assert_matches_sql(forecast_df.drop("predicted_speed"), expected_sql, odd_dir)
    assert all(0 <= row.predicted_speed <= 40 for row in forecast_df.collect())


def test_infers_routes_of_held_out_trips(spark, sample_dir):
    labeled = (
        learning.trip_route_inference(spark, sample_dir)
        .where("route_id IS NOT NULL")
        .collect()
    )
    assert len(labeled) >= 15
    assert sum(row[1:3] == row[3:5] for row in labeled) >= 0.8 * len(labeled)


def test_infers_direction_from_heading_and_falls_back_to_most_common_route(spark):
    def make_track(trip_id: int, day: int, eastbound: bool, y: float = 0) -> list[dict]:
        return [
            point(trip_id, 86_400 * day + 20 * n, 400 * (n if eastbound else 11 - n), y)
            for n in range(12)
        ]

    rows = (
        make_track(1, 0, True)
        + make_track(2, 0, True)
        + make_track(3, 0, False)
        + make_track(4, 1, False)
    )
    rows += make_track(5, 0, False, y=9000) + make_track(6, 1, True)[:9]
    labels = {1: "Out", 2: "Out", 3: "Back", 4: "Out", 5: "out"}
    trip_df = frame(
        spark,
        "trip",
        [
            {"trip_id": n, "route_id": 8, "direction": direction}
            for n, direction in labels.items()
        ],
    )
    breadcrumb_df = frame(spark, "breadcrumb", rows)
    inferred_df = route_inference.infer_routes(
        breadcrumb_df, trip_df, date(2024, 3, 10)
    )
    assert_same_rows(inferred_df, [(4, 8, "Out", 8, "Back"), (5, None, None, 8, "Out")])
    untrained = route_inference.infer_routes(
        breadcrumb_df, trip_df, date(2020, 1, 1)
    ).collect()
    assert [row[3:] for row in untrained] == [(None, None)] * 5


def test_infers_most_similar_route_even_when_outranked_on_every_transition(spark):
    def make_track(trip_id: int, day: int, positions: range) -> list[dict]:
        return [point(trip_id, 86_400 * day + 20 * n, 600 * n, 0) for n in positions]

    # Two short routes share each third of the street; only route 7 covers its full length.
    extents = [range(0, 12), range(11, 24), range(23, 36)] * 2 + [range(36)]
    rows = [
        row
        for n, positions in enumerate(extents, 1)
        for row in make_track(n, 0, positions)
    ]
    rows += make_track(8, 1, range(36)) + make_track(9, 1, range(12))
    labels = [{"trip_id": n, "route_id": n, "direction": "Out"} for n in range(1, 8)]
    inferred_df = route_inference.infer_routes(
        frame(spark, "breadcrumb", rows),
        frame(spark, "trip", labels),
        date(2024, 3, 10),
    )
    assert_same_rows(
        inferred_df, [(8, None, None, 7, "Out"), (9, None, None, 1, "Out")]
    )


def test_clusters_are_compact_ordered_and_deterministic(spark, sample_dir):
    clusters_df = learning.cell_profile_clusters(spark, sample_dir)
    cells = clusters_df.toPandas()
    profiles = cells[list(cell_profiles.PROFILE_COLUMNS)]
    centroids = profiles.groupby(cells.cluster_no).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == cells.cluster_no).mean() >= 0.98
    inertia = distances[np.arange(len(cells)), cells.cluster_no - 1].sum()
    assert inertia <= 0.55 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert_same_rows(
        learning.cell_profile_clusters(spark, sample_dir), clusters_df.collect()
    )


@pytest.mark.parametrize("speeds", [[3], [3, 3, 1], [1] * 40 + [2, 3, 3.001]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, speeds):
    rows = [
        point(1, 0, 1000 * n, 0, float(speed)) for n, speed in enumerate(speeds)
    ] * 10
    profiles_df = cell_profiles.daily_profiles(frame(spark, "breadcrumb", rows))
    cluster_by_speed = {speed: n for n, speed in enumerate(sorted(set(speeds)), 1)}
    clusters_df = cell_profiles.cluster_profiles(profiles_df).select(
        "night", "cluster_no"
    )
    assert_same_rows(
        clusters_df, [(float(speed), cluster_by_speed[speed]) for speed in speeds]
    )


def test_k_means_iterates_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_SETTLED_SHARE", 0)
    df = spark.range(300).selectExpr("double(id) AS x")
    pdf = df.withColumn("cluster", clustering.k_means(df, ["x"], 4)).toPandas()
    centroids = pdf.groupby("cluster").x.mean().to_numpy()
    distances = np.abs(pdf.x.to_numpy()[:, None] - centroids)
    assert len(centroids) == 4
    assert np.array_equal(distances[pdf.index, pdf.cluster - 1], distances.min(axis=1))


def make_corner_route(trip_id: int, rng: Random) -> list[dict]:
    """Generate a noisy GPS track: 6000 feet east at 10 m/s, then 6000 feet north at 1 m/s."""
    rows = []
    for n, feet in enumerate(range(rng.randrange(300), 12_000, 300)):
        x = min(feet, 6000) + rng.gauss(0, 25)
        y = max(feet - 6000, 0) + rng.gauss(0, 25)
        rows.append(point(trip_id, 20 * n, x, y, 10.0 if feet < 6000 else 1.0))
    return rows


def make_single_route_trips(spark, n_trips: int):
    return frame(
        spark,
        "trip",
        [{"trip_id": n, "route_id": 1, "direction": "Out"} for n in range(n_trips)],
    )


def test_route_centerline_is_robust_to_faulty_tracks(spark):
    rng = Random(7)
    tracks = [make_corner_route(trip_id, rng) for trip_id in range(30)]
    tracks[0] = tracks[0][:15]
    for trip_id in range(10, 30):
        tracks[trip_id].append(point(trip_id, -9000, 400 * trip_id, -2000))
    tracks[1][20]["latitude"] += 0.1
    for row in tracks[2][5:12]:
        row["latitude"] -= 0.003
    breadcrumb_df = frame(
        spark, "breadcrumb", [row for track in tracks for row in track]
    )
    segments = (
        route_shapes.route_shapes(breadcrumb_df, make_single_route_trips(spark, 30))
        .orderBy("segment_no")
        .collect()
    )

    vertices = [
        ((s.from_longitude + 122.7) * 255_700, (s.from_latitude - 45.5) * 364_800)
        for s in segments
    ]
    errors = [min(abs(y), abs(x - 6000)) for x, y in vertices]
    assert np.mean(errors) < 10 and max(errors) < 50
    assert sum(s.length_meters for s in segments) == pytest.approx(
        12_000 * 0.3048, rel=0.05
    )
    assert sum(s.n_readings for s in segments) == breadcrumb_df.count() - 8 - 20
    assert (segments[3].mean_speed, segments[-3].mean_speed) == (10.0, 1.0)


def test_300_km_route_preserves_segment_spacing(spark):
    coords = [
        (1000 * min(n, 990 - n) - 330_000, 0 if n <= 495 else 1000) for n in range(991)
    ]
    breadcrumb_df = frame(
        spark, "breadcrumb", [point(0, 20 * n, *xy) for n, xy in enumerate(coords)]
    )
    segments = route_shapes.route_shapes(
        breadcrumb_df, make_single_route_trips(spark, 1), refinements=0
    ).toPandas()
    assert (
        segments.length_meters.sum() > 300_000
        and segments.length_meters.max() <= 300 * 0.3048
    )


def test_most_sample_readings_lie_near_route_centerline(spark, sample_dir):
    breadcrumb_df, trip_df = read_tables(spark, sample_dir, "breadcrumb", "trip")
    labeled_df = breadcrumb_df.join(
        trip_df.where("route_id IS NOT NULL AND direction IN ('Out', 'Back')"),
        "trip_id",
    )
    n_points = sum(
        map(len, group_tracks_by_trip(labeled_df.toArrow().to_pylist()).values())
    )
    segments = (
        learning.route_shape_inference(spark, sample_dir)
        .toPandas()
        .dropna(subset="mean_offset_meters")
    )
    assert 0.95 * n_points <= segments.n_readings.sum() <= n_points
    assert np.average(segments.mean_offset_meters, weights=segments.n_readings) < 8


def test_injected_anomalies_are_detected_and_classified(spark):
    rng = Random(8)
    tracks = [make_corner_route(trip_id, rng) for trip_id in range(30)]
    visits = [
        [
            {
                "trip_id": trip_id,
                "location_id": n,
                "stop_time": 90 * n,
                "arrive_time": time,
                "leave_time": time + 9,
            }
            for n, time in enumerate(90 * n + rng.randrange(40) for n in range(10))
        ]
        for trip_id in range(30)
    ]
    for detour_row, faulty_row, stalled_row in zip(
        *(track[2:18] for track in tracks[:3])
    ):
        detour_row["latitude"] -= 0.01
        faulty_row["latitude"] = 0.0
        stalled_row["speed"] = 0.0
    del visits[3][3:8]
    visits[4][-1]["leave_time"] += 600
    visits[5][-1] |= {"arrive_time": 2000, "leave_time": 2000}
    for n, recovering_visit in enumerate(visits[6]):
        recovering_visit |= dict.fromkeys(
            ["arrive_time", "leave_time"], 90 * n + 80 * (9 - n)
        )
    scores = unusual_trips.score_trips(
        frame(spark, "breadcrumb", [row for track in tracks for row in track]),
        make_single_route_trips(spark, 30),
        frame(
            spark,
            "stop_visits",
            make_visits(*(visit for trip in visits for visit in trip)),
        ),
    ).collect()
    findings = [
        "detour",
        "faulty_unit",
        "held_up",
        "missed_stops",
        "long_stay",
        "lost_time",
    ]
    assert len(scores) == 30
    assert {row.trip_id: row.finding for row in scores if row.unusual} == dict(
        enumerate(findings)
    )


def test_route_shapes_and_anomaly_scores_handle_edge_cases(
    spark, odd_rows, odd_dir, tiny_limits
):
    segments = learning.route_shape_inference(spark, odd_dir).collect()
    assert segments and all(
        45.2 <= round(row.from_latitude, 9) <= 45.7 for row in segments
    )
    scores = learning.unusual_trip_detection(spark, odd_dir).collect()
    trip_ids = {
        row["trip_id"]
        for row in odd_rows["breadcrumb"] + get_latest_visits(odd_rows["stop_visits"])
    }
    assert sorted(row.trip_id for row in scores) == sorted(trip_ids - {None})
    assert all(math.isfinite(row.score) for row in scores)
