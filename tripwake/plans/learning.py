"""Model training and prediction on the tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripwake.models import (
    cell_profiles,
    dwell,
    forecasts,
    route_inference,
    route_shapes,
    unusual_trips,
)
from tripwake.sources.tables import read_table, read_tables

# Default split date: models train on earlier days and predict from this day onward.
FIRST_FORECAST_DAY = date(2024, 3, 7)


def dwell_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of dwell time in seconds per boarding, alighting and lift use."""
    return dwell.fit_dwell_model(read_table(spark, data_dir, "stop_visits"))


def arrival_delay_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict each bus's arrival delay five stops ahead."""
    return forecasts.arrival_delay_forecast(
        read_table(spark, data_dir, "stop_visits"), first_day
    )


def cell_speed_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict the hourly speed in each grid cell."""
    return forecasts.cell_speed_forecast(
        read_table(spark, data_dir, "breadcrumb"), first_day
    )


def trip_route_inference(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Infer route and direction from GPS tracks, including for trips without stop events."""
    return route_inference.infer_routes(
        *read_tables(spark, data_dir, "breadcrumb", "trip"), first_day
    )


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells into four clusters by daily speed profile."""
    profiles = cell_profiles.daily_profiles(read_table(spark, data_dir, "breadcrumb"))
    return cell_profiles.cluster_profiles(profiles)


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's centre line and the speeds along it from GPS tracks."""
    return route_shapes.route_shapes(
        *read_tables(spark, data_dir, "breadcrumb", "trip")
    )


def unusual_trip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each trip's path, speeds and stops against comparable trips."""
    return unusual_trips.score_trips(
        *read_tables(spark, data_dir, "breadcrumb", "trip", "stop_visits")
    )
