"""Tests for map exports and track simplification against pure Python reference implementations."""

import json
import math
import re
from collections import defaultdict
from itertools import groupby
from pathlib import Path
from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.rows import frame, point, read_rows, group_tracks_by_trip, write_tables
from tripwake.analytics.movement import simplified_tracks, trip_lines
from tripwake.operators import simplify
from tripwake.plans import maps, trips
from tripwake.session import FEATURES_PER_FILE, SLICE_ROWS
from tripwake.sources.extracts import parse_extract_points, read_extract_files


def read_feature_collections(directory: Path) -> list[list[dict]]:
    documents = [json.loads(path.read_text()) for path in directory.rglob("part-*")]
    assert {document["type"] for document in documents} == {"FeatureCollection"}
    return [document["features"] for document in documents]


def feature(geometry_type: str, coordinates: list, **properties) -> dict:
    return {
        "type": "Feature",
        "geometry": {"type": geometry_type, "coordinates": coordinates},
        "properties": properties,
    }


def test_geojson_export_writes_points_from_extracts(
    spark, sample_dir, tmp_path, set_limit
):
    set_limit(FEATURES_PER_FILE, 500)
    edge_cases = [
        r"1\t1\t1",
        r"1e2\t -.5\t+3 \tmore",
        r"1\t2\t3.0",
        r"inf\t2\t3",
        "1\t2\t3",
        r"1\t2",
        "",
        r"9\t9\t9",
    ]
    lines = read_rows(sample_dir, "map_lines")
    lines += [
        {"file_id": -1, "line_no": 10 * n + 5, "line_text": text}
        for n, text in enumerate(edge_cases)
    ]
    lines_by_file = defaultdict(list)
    for line in lines:
        lines_by_file[line["file_id"]].append((line["line_no"], line["line_text"]))
    expected = []
    for file_id, numbered_lines in lines_by_file.items():
        for line_no, text in sorted(numbered_lines)[1:-1]:
            try:
                x, y, speed = text.split("\\t")[:3]
                x, y, speed = float(x), float(y), int(speed)
            except ValueError:
                continue
            if math.isfinite(x + y):
                expected.append(
                    (
                        file_id,
                        line_no,
                        x,
                        y,
                        speed,
                        feature("Point", [x, y], speed=speed),
                    )
                )

    result_df = maps.geojson_export_job(
        spark, write_tables(tmp_path, map_lines=lines), f"{tmp_path}/out"
    )
    assert_same_rows(
        [(*row[:5], json.loads(row.feature)) for row in result_df.collect()], expected
    )
    written = read_feature_collections(tmp_path / "out")
    assert max(map(len, written)) <= 500
    assert_same_rows(
        [(item,) for items in written for item in items], [row[5:] for row in expected]
    )


def test_map_extracts_round_trip(spark, sample_dir, tmp_path):
    points_df = maps.map_extract(
        spark, sample_dir, str(tmp_path), {"day": range(6, 20)}, "Saturday"
    )
    assert {row.rush for row in points_df.collect()} == {"day"}
    first_file = next(tmp_path.glob("extracts/route_id=*/direction=*/rush=day/*.csv"))
    assert re.match(r"longitude\\tlatitude\\tspeed\n", first_file.read_text())
    parsed_df = parse_extract_points(
        read_extract_files(spark, f"{tmp_path}/extracts"), footer=False
    )
    columns = ["longitude", "latitude", "speed"]
    assert_same_rows(parsed_df.select(columns), points_df.select(columns).collect())


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    Path(tmp_path, "extract.txt").write_text("".join(f"{n}\n" for n in range(1, 2001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = read_extract_files(session, str(tmp_path))
    assert lines_df.where("line_no = line_text").count() == 2000


def test_trip_linestrings_match_reference(
    spark, odd_rows, odd_dir, tiny_limits, tmp_path
):
    routes = {trip["trip_id"]: trip["route_id"] for trip in odd_rows["trip"]}
    expected = []
    for trip_id, track in group_tracks_by_trip(odd_rows["breadcrumb"]).items():
        path = [position for position, _ in groupby([x, y] for _, y, x in track)]
        if len(path) >= 2:
            line = feature(
                "LineString", path, trip_id=trip_id, route_id=routes.get(trip_id)
            )
            expected.append(
                (trip_id, routes.get(trip_id), len(path), *map(list, zip(*path)), line)
            )
    result = maps.trip_linestrings(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows([(*row[:5], json.loads(row.feature)) for row in result], expected)
    written = [
        (item,) for items in read_feature_collections(tmp_path) for item in items
    ]
    assert_same_rows(written, [row[5:] for row in expected])


def expected_simplified_tracks(breadcrumb_rows: list[dict]) -> list[tuple]:
    def douglas_peucker(points: list[complex], first: int, last: int) -> list[int]:
        start = points[first]
        chord = points[last] - points[first]
        distances = {}
        for n in range(first + 1, last):
            fraction = (
                min(1, max(0, ((points[n] - start) / chord).real)) if chord else 0
            )
            distances[n] = abs(points[n] - start - fraction * chord)
        max_distance = max(distances.values(), default=0)
        if max_distance <= 80:
            return []
        split = min(
            n for n, distance in distances.items() if distance >= max_distance - 1e-6
        )
        return [
            *douglas_peucker(points, first, split),
            split,
            *douglas_peucker(points, split, last),
        ]

    rows = []
    for trip_id, track in group_tracks_by_trip(breadcrumb_rows).items():
        points = [
            complex((x + 122.7) * 255_700, (y - 45.5) * 364_800) for _, y, x in track
        ]
        retained_indices = {
            0,
            len(track) - 1,
            *douglas_peucker(points, 0, len(track) - 1),
        }
        rows += [(trip_id, n + 1, *track[n]) for n in retained_indices]
    return rows


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_simplified_tracks_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = expected_simplified_tracks(read_rows(data_dir, "breadcrumb"))
    assert_same_rows(trips.trip_shape_simplify(spark, data_dir), expected)


def test_simplifies_tracks_exceeding_slice_limit(spark, set_limit):
    set_limit(SLICE_ROWS, 20)
    rng = Random(2)
    loop = [
        point(
            1, n, 2000 * math.cos(n / 60 * math.tau), 2000 * math.sin(n / 60 * math.tau)
        )
        for n in range(61)
    ]
    straight = [point(2, n, 100 * n, rng.uniform(-30, 30)) for n in range(50)]
    out_and_back = [point(3, n, 100 * min(n, 70 - n), 0) for n in range(55)]
    rows = [
        *loop,
        *straight,
        *out_and_back,
        point(4, 0, 0, 0),
        point(5, 0, 0, 0),
        point(5, 1, 0, 0),
    ]
    assert_same_rows(
        simplified_tracks(frame(spark, "breadcrumb", rows)),
        expected_simplified_tracks(rows),
    )


def test_simplification_takes_few_passes_with_unbalanced_splits(
    spark, set_limit, monkeypatch
):
    set_limit(SLICE_ROWS, 40)
    rng = Random(3)
    vertices = [(0, 0), (1000, 0), (0, 1000)]
    cyclic_track = [point(1, n, *vertices[n % 3]) for n in range(800)]
    noisy_track = [
        point(2, n, 9 * n + rng.gauss(0, 90), rng.gauss(0, 90)) for n in range(3000)
    ]
    original_cut, passes = simplify._cut, []
    monkeypatch.setattr(
        simplify, "_cut", lambda *args: passes.append(1) or original_cut(*args)
    )
    for rows, max_passes in ((cyclic_track, 4), (noisy_track, 8)):
        passes.clear()
        assert_same_rows(
            simplified_tracks(frame(spark, "breadcrumb", rows)),
            expected_simplified_tracks(rows),
        )
        assert len(passes) <= max_passes


def test_long_linestring_preserves_point_order_across_slices(spark, set_limit):
    set_limit(SLICE_ROWS, 1000)
    rows = [point(1, n, n % 977, n % 13) for n in range(10_000)]
    breadcrumb_df = frame(spark, "breadcrumb", Random(1).sample(rows, len(rows)))
    (line,) = trip_lines(breadcrumb_df, frame(spark, "trip", [])).collect()
    assert line.longitudes == [row["longitude"] for row in rows]


def test_maps_are_partitioned_by_route_direction_and_rush(spark, sample_dir, tmp_path):
    points = maps.rush_hour_map_job(spark, sample_dir, str(tmp_path)).collect()
    partition = "route_id={}/direction={}/rush={}".format(*points[0])
    written = [
        (item,)
        for items in read_feature_collections(tmp_path / "points" / partition)
        for item in items
    ]
    partition_rows = (row for row in points if row[:3] == points[0][:3])
    assert_same_rows(
        written,
        [
            (feature("Point", [x, y], speed=speed),)
            for *_, x, y, speed in partition_rows
        ],
    )
    assert list(tmp_path.glob(f"extracts/{partition}/*.csv"))
