"""Check the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from tripwake.plans import ingest, maps, quality, service, trips, upkeep


@pytest.fixture
def explain(spark, sample_dir, capsys):
    def get_physical_plan(plan) -> str:
        plan(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "plan",
    [
        upkeep.position_interpolation,
        quality.signal_gaps,
        trips.standstill_episodes,
        service.trip_load_profile,
    ],
)
def test_deduplication_and_window_scans_share_one_shuffle_and_sort(explain, plan):
    plan_text = explain(plan)
    assert (count_nodes(plan_text, "Exchange"), count_nodes(plan_text, "Sort")) == (
        1,
        1,
    )


def test_speed_grid_prunes_columns_and_pushes_down_bounds_filter(explain):
    plan_text = explain(maps.speed_grid)
    assert (
        "ReadSchema: struct<latitude:double,longitude:double,speed:double>" in plan_text
    )
    assert "GreaterThanOrEqual(latitude,45.2)" in plan_text


def test_filter_on_decoded_fields_parses_json_once_without_python_udfs(explain):
    plan_text = explain(
        lambda *args: ingest.breadcrumb_decode(*args).where(
            "meters > 0 AND act_time > 0"
        )
    )
    assert plan_text.count("from_json(") == 1 and "Python" not in plan_text


@pytest.mark.parametrize(
    "plan",
    [maps.bottleneck_cells, maps.map_point_sample, trips.longest_trips_per_route],
)
def test_top_n_applies_partial_limit_before_shuffle(explain, plan):
    assert re.search(r"row_number\(\), \d+, Partial", explain(plan))
