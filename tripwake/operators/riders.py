"""Estimate passenger loads and origin-destination flows from boarding and alighting counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, lit, product

from tripwake.operators.sequences import Sequences, overall, position, running
from tripwake.operators.tracks import max_rows_per_trip
from tripwake.operators.visits import plausible_count, trip_visits
from tripwake.storage.scratch import materialize

# Flows are computed directly within stages of this many visits, then propagated between stages.
# The fraction of riders staying aboard at a visit is either 0 or at least 1/101, so the product
# over a stage cannot underflow.
STAGE_VISITS = 64

_STAGE_KEYS = ["trip_id", "stage"]


def riders_aboard(stop_visits: DataFrame) -> Sequences:
    """Return trip visits with `stop_no`, `n_stops`, `ons`, `offs`, `riders` and `unmatched_offs`.

    Alightings are applied before boardings, and those that would make the load negative count as
    unmatched. The recurrence needs no loop: the cumulative unmatched count is how far the minimum
    of the unclamped running balance is below zero.
    """
    balance_after_alighting = col("balance") - col("ons")
    return (
        trip_visits(stop_visits, "ons", "offs")
        .with_columns(ons=plausible_count("ons"), offs=plausible_count("offs"))
        .scan(
            stop_no=position(),
            n_stops=overall("sum", lit(1)),
            balance=running("sum", col("ons") - col("offs")),
        )
        .scan(lowest_before=running("min", balance_after_alighting, own=False))
        .with_columns(
            riders=expr("balance - least(0, lowest_before, balance - ons)"),
            unmatched_offs=expr(
                "greatest(0, least(0, lowest_before) - (balance - ons))"
            ),
        )
    )


def _build_stages(stop_visits: DataFrame, stage_visits: int) -> DataFrame:
    """Split trips into stages and compute rider retention at each visit within a stage.

    `leg` counts how many times the bus has emptied in the stage, and `kept` is the cumulative
    product of the retention rates at its other visits. For a group that boarded in the current
    leg, `weight * kept` is the number of riders still aboard.
    """
    running_window = (
        Window.partitionBy(_STAGE_KEYS)
        .orderBy("stop_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_sql = "riders - ons"
    retention_sql = f"coalesce(try_divide({remaining_sql}, {remaining_sql} + offs - unmatched_offs), 0)"
    boarding_sql = (
        "if(ons > 0, struct(location_id AS origin_id, leg, ons / kept AS weight), NULL)"
    )
    return (
        riders_aboard(stop_visits)
        .rows.selectExpr(
            "trip_id",
            "location_id",
            "stop_no",
            "n_stops",
            "ons",
            f"(stop_no - 1) div {stage_visits} AS stage",
            f"stop_no % {stage_visits} = 0 AND stop_no < n_stops AS ends_stage",
            f"if(stop_no = n_stops, 0, {retention_sql}) AS stay",
        )
        .withColumns(
            {
                "leg": count_if(col("stay") == 0).over(running_window),
                "kept": product(expr("if(stay = 0, 1, stay)")).over(running_window),
            }
        )
        .withColumns(
            {
                "boarded_before": collect_list(expr(boarding_sql)).over(
                    running_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "boarded_here": expr(boarding_sql),
                "alighting_leg": expr("leg - int(stay = 0)"),
                "alighting": expr("if(stay = 0, kept, kept * (1 - stay) / stay)"),
            }
        )
    )


def _aboard_after_stages(stages: DataFrame) -> DataFrame:
    """Return the number of riders from each origin who are aboard at the end of each stage.

    This is a prefix scan by recursive doubling: each iteration propagates riders across twice as
    many stages, stopping when no rider travels that far.
    """
    stage_ends = stages.where("ends_stage")
    aboard = (
        stage_ends.selectExpr(
            "*", "explode(array_append(boarded_before, boarded_here)) AS group"
        )
        .where("group.leg = leg")
        .selectExpr(*_STAGE_KEYS, "group.origin_id", "group.weight * kept AS riders")
    )
    retention = stage_ends.where("leg = 0").selectExpr(*_STAGE_KEYS, "kept AS share")
    stride = 1
    while not retention.isEmpty():
        target_stage = col("stage") + stride
        propagated = (
            aboard.withColumn("stage", target_stage)
            .join(retention, _STAGE_KEYS)
            .selectExpr(*_STAGE_KEYS, "origin_id", "riders * share AS riders")
        )
        totals = (
            aboard.union(propagated).groupBy(*_STAGE_KEYS, "origin_id").sum("riders")
        )
        aboard = materialize(totals.toDF(*aboard.columns), "aboard")
        next_retention = (
            retention.select(
                "trip_id", target_stage.alias("stage"), col("share").alias("earlier")
            )
            .join(retention, _STAGE_KEYS)
            .selectExpr(*_STAGE_KEYS, "earlier * share AS share")
        )
        retention = materialize(next_retention.where("share > 0"), "riding")
        stride *= 2
    return aboard


def rider_flows(stop_visits: DataFrame, stage_visits: int = STAGE_VISITS) -> DataFrame:
    """Return the expected `riders` from each `origin_id` to each `destination_id`, over all trips.

    Alightings are allocated to origin stops in proportion to each origin's riders still aboard.
    All remaining riders alight at a trip's last visit.
    """
    stages = _build_stages(stop_visits, stage_visits)

    def get_alighting_visits(df: DataFrame) -> DataFrame:
        return df.where("stay < 1").withColumnRenamed("location_id", "destination_id")

    flows = (
        get_alighting_visits(stages)
        .selectExpr("*", "explode(boarded_before) AS group")
        .where("group.leg = alighting_leg")
        .selectExpr(
            "group.origin_id", "destination_id", "group.weight * alighting AS riders"
        )
    )
    if max_rows_per_trip(stop_visits) > stage_visits:
        long_trip_stages = materialize(
            stages.where(col("n_stops") > stage_visits), "stages"
        )
        flows = flows.union(
            _aboard_after_stages(long_trip_stages)
            .withColumn("stage", col("stage") + 1)
            .join(
                get_alighting_visits(long_trip_stages).where(
                    "alighting_leg = 0 AND stage > 0"
                ),
                _STAGE_KEYS,
            )
            .selectExpr("origin_id", "destination_id", "riders * alighting AS riders")
        )
    return flows.groupBy("origin_id", "destination_id").agg(
        F.sum("riders").alias("riders")
    )
