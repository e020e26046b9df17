"""Speed and delay forecasts based on historical averages by location and time.

Both use the same additive model: the global mean, plus an effect for hour and day type, a location
effect, and a location effect for peak or off-peak hours. Each effect is the mean residual of the
previous ones, shrunk towards zero where data is sparse, so an unseen location or hour falls back
on the remaining effects. Fitting requires only sums and counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    hour,
    lead,
    least,
    lit,
    when,
)

from tripwake.functions.clock import as_date, is_weekday, period_start
from tripwake.functions.columns import nested_literal
from tripwake.functions.geo import CELL_COLUMNS
from tripwake.functions.numbers import zero_if_null
from tripwake.operators.sequences import position
from tripwake.operators.tracks import MAX_BUS_SPEED, speeds_by_cell
from tripwake.operators.visits import trip_visits
from tripwake.storage.scratch import materialize

# Slots 0-23 are weekend hours and slots 24-47 are weekday hours.
_TIME_SLOT = "24 * int(weekday) + hour"
_TIME_SLOTS = 48
_RUSH_HOUR_CONDITION = "weekday AND (hour BETWEEN 7 AND 8 OR hour BETWEEN 15 AND 17)"
# Prior weights: an effect estimated from this many observations is shrunk by half.
_PRIOR, _PERIOD_PRIOR = 4, 12

# A larger delay change within a few stops indicates a bad record and is clipped for training.
_MAX_DELAY_CHANGE = 1800
_MAX_STAY_SECONDS = 600


@dataclass(frozen=True)
class PlaceTimeModel:
    """Fitted additive model. Prediction needs the `place` columns, `weekday` and `hour` (0-23)."""

    place: list[str]
    usual_at_time: Column
    place_effects: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, location_keys: Sequence[str]) -> PlaceTimeModel:
        """Fit the model on rows that each hold the `total` of `n` observations."""
        slot_totals = (
            history.groupBy(expr(_TIME_SLOT)).agg(F.sum("total"), F.sum("n")).collect()
        )
        global_mean = sum(total for _, total, _ in slot_totals) / max(
            sum(n for _, _, n in slot_totals), 1
        )
        slot_means = [global_mean] * _TIME_SLOTS
        for slot, total, n in slot_totals:
            slot_means[slot] = (total + _PRIOR * global_mean) / (n + _PRIOR)
        time_baseline = nested_literal(slot_means, "array<double>")[expr(_TIME_SLOT)]

        residual = col("total") - col("n") * time_baseline
        place_effect = F.sum(residual) / (F.sum("n") + _PRIOR)

        def estimate_period_effect(in_period: Column) -> Column:
            total, n = (
                zero_if_null(F.sum(when(in_period, value)))
                for value in (residual, col("n"))
            )
            return (total + _PERIOD_PRIOR * place_effect) / (n + _PERIOD_PRIOR)

        place_effects = history.groupBy(*location_keys).agg(
            estimate_period_effect(expr(_RUSH_HOUR_CONDITION)).alias("rush_effect"),
            estimate_period_effect(~expr(_RUSH_HOUR_CONDITION)).alias("calm_effect"),
        )
        return cls(
            list(location_keys), time_baseline, materialize(place_effects, "effects")
        )

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction, rounded to three decimals so summation order does not affect it."""
        prediction = self.usual_at_time + expr(
            f"nvl(if({_RUSH_HOUR_CONDITION}, rush_effect, calm_effect), 0)"
        )
        with_effects = df.join(self.place_effects, self.place, "left")
        return with_effects.select(
            *df.columns, F.round(prediction, 3).alias(output_column)
        )


def cell_speed_forecast(breadcrumb: DataFrame, start_date: date) -> DataFrame:
    """Return predicted and actual hourly cell speeds from `start_date`, trained on earlier days."""
    hourly_speeds = (
        speeds_by_cell(breadcrumb.where("tstamp IS NOT NULL"))
        .groupBy(*CELL_COLUMNS, period_start("tstamp", 3600).alias("hour_start"))
        .agg(
            count("*").alias("n"),
            avg("speed").alias("actual_speed"),
            F.sum(least("speed", lit(MAX_BUS_SPEED))).alias("total"),
        )
        .withColumns({"weekday": is_weekday("hour_start"), "hour": hour("hour_start")})
    )
    hourly_speeds = materialize(hourly_speeds, "hours")
    is_historical = as_date("hour_start") < start_date
    model = PlaceTimeModel.fit(hourly_speeds.where(is_historical), CELL_COLUMNS)
    return model.predict(hourly_speeds.where(~is_historical), "speed").selectExpr(
        *CELL_COLUMNS,
        "hour_start",
        "n AS n_readings",
        "actual_speed",
        "greatest(speed, 0) AS predicted_speed",
    )


def _visits_with_target(stop_visits: DataFrame, stops_ahead: int) -> DataFrame:
    ordered = trip_visits(stop_visits, "service_date", "arrive_time", "leave_time")
    target = expr(
        "struct(visit_id, location_id, service_date, arrive_time - stop_time AS delay)"
    )
    if not ordered.sliced:
        trip_window = Window.partitionBy(*ordered.keys).orderBy(*ordered.order)
        return ordered.rows.withColumn(
            "target", lead(target, stops_ahead).over(trip_window)
        )
    numbered = ordered.scan(stop_no=position()).rows
    targets = numbered.select(
        "trip_id",
        (col("stop_no") - stops_ahead).alias("stop_no"),
        target.alias("target"),
    )
    return numbered.join(targets, ["trip_id", "stop_no"])


def arrival_delay_forecast(
    stop_visits: DataFrame, start_date: date, stops_ahead: int = 5
) -> DataFrame:
    """Return predicted and actual delay `stops_ahead` stops after each visit from `start_date` on.

    The prediction is the departure delay at the current stop, plus the typical change in delay
    between the two stops at that hour, estimated from the days before `start_date`.
    """
    dwell_expr = "leave_time - arrive_time"
    visit_pairs = (
        _visits_with_target(stop_visits, stops_ahead)
        .where("arrive_time IS NOT NULL AND target.delay IS NOT NULL")
        .selectExpr(
            "visit_id",
            "target.visit_id AS target_visit_id",
            "arrive_time - stop_time AS current_delay",
            "target.delay AS actual_delay",
            "service_date",
            "target.service_date AS target_date",
            "location_id",
            "target.location_id AS target_location_id",
            f"if({dwell_expr} BETWEEN 0 AND {_MAX_STAY_SECONDS}, {dwell_expr}, 0) AS stay",
            "int(pmod(arrive_time div 3600, 24)) AS hour",
        )
        .withColumn("weekday", is_weekday("service_date"))
    )
    visit_pairs = materialize(visit_pairs, "stretches")
    is_historical = col("service_date") < start_date
    delay_change = expr("actual_delay - current_delay - stay")
    clipped_change = greatest(
        lit(-_MAX_DELAY_CHANGE), least(delay_change, lit(_MAX_DELAY_CHANGE))
    )
    training_pairs = visit_pairs.where(
        is_historical & (col("target_date") < start_date)
    )
    history = training_pairs.withColumns({"total": clipped_change, "n": lit(1)})
    model = PlaceTimeModel.fit(history, ["location_id", "target_location_id"])
    return model.predict(visit_pairs.where(~is_historical), "gain").selectExpr(
        "visit_id",
        "target_visit_id",
        "current_delay",
        "actual_delay",
        "current_delay + stay + gain AS predicted_delay",
    )
