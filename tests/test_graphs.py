"""Tests for iterative algorithms on inputs that require multiple iterations."""

from random import Random

import pytest

from tests.compare import assert_matches_sql
from tests.rows import make_visits, write_tables
from tripwake.operators import paths
from tripwake.operators.riders import rider_flows
from tripwake.plans import maps, service
from tripwake.plans.sql import statement
from tripwake.session import GRAPH_BLOCK_EDGES
from tripwake.sources.tables import read_table


def test_connected_zigzag_cells_form_one_zone(spark, tmp_path):
    zigzag = [(abs(x % 20 - 10), x) for x in range(70)]
    rows = [
        {"latitude": 45.301 + y / 500, "longitude": -122.999 + x / 500, "speed": 1.0}
        for y, x in [*zigzag, (30, 0), (30, 1), (30, 3)] * 3
    ]
    data_dir = write_tables(tmp_path, breadcrumb=rows)
    zones = maps.congestion_zones(spark, data_dir).toArrow()
    assert set(zones["zone_cells"].to_pylist()) == {70, 2, 1}
    assert_matches_sql(zones, statement("congestion_zones"), data_dir)


@pytest.mark.parametrize("name", ["travel_time_from_hub", "earliest_arrival_from_hub"])
def test_shortest_paths_across_blocks(spark, tmp_path, set_limit, name):
    set_limit(GRAPH_BLOCK_EDGES, 30)
    rng, visits = Random(4), []
    for trip_id in range(24):
        route, now = trip_id % 6, 25_000 + 90 * trip_id
        for stop_index, stop in enumerate(
            rng.sample(range(4 * route, 4 * route + 8), 6)
        ):
            now += rng.choice([0, 30, 30, 60])
            times = {"stop_time": stop_index, "arrive_time": now, "leave_time": now}
            visits.append(
                {
                    "trip_id": trip_id,
                    "route_number": route,
                    "location_id": stop,
                    **times,
                }
            )
    data_dir = write_tables(tmp_path, stop_visits=make_visits(*visits))
    assert_matches_sql(
        getattr(service, name)(spark, data_dir), statement(name), data_dir
    )


def test_small_graph_is_partitioned_into_one_block_per_core(spark):
    edges_df = spark.range(800).selectExpr(
        "0 AS graph",
        "0 AS line",
        "id AS source",
        "id + 1 AS target",
        "0d AS leaves",
        "1d AS cost",
    )
    sizes = [len(block.edges) for block in paths._partition_edges(edges_df).collect()]
    assert sum(sizes) == 800 and max(sizes) == -(
        -800 // spark.sparkContext.defaultParallelism
    )


def test_rider_flows_propagate_across_stages(spark, tmp_path):
    rng = Random(6)
    visits = [
        {
            "trip_id": n % 2,
            "stop_time": n,
            "location_id": rng.randrange(9),
            "ons": rng.randrange(5),
            "offs": offs,
        }
        for n, offs in enumerate(
            rng.choices([0, 1, 2], k=50) + [100] + rng.choices([0, 3], k=20)
        )
    ]
    data_dir = write_tables(tmp_path, stop_visits=make_visits(*visits))
    flows_df = rider_flows(read_table(spark, data_dir, "stop_visits"), stage_visits=3)
    assert_matches_sql(
        flows_df.where("riders > 1e-6"), statement("origin_destination_flows"), data_dir
    )


def test_transfer_skips_alternating_same_route_and_same_trip_departures(
    spark, tmp_path
):
    departures = [(1, 50 + n) if n % 2 else (2 + n, 1) for n in range(40)] + [(9, 9)]
    visits = [
        {
            "route_number": route,
            "trip_id": trip_id,
            "location_id": 1,
            "stop_time": n,
            "leave_time": 100 + n,
        }
        for n, (route, trip_id) in enumerate(departures)
    ]
    arrival = {
        "route_number": 1,
        "trip_id": 1,
        "location_id": 1,
        "stop_time": -1,
        "arrive_time": 0,
    }
    data_dir = write_tables(tmp_path, stop_visits=make_visits(arrival, *visits))
    assert service.transfer_waits(spark, data_dir).collect() == [(1, 1, 1, 42, 9, 140)]
