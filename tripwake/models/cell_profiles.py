"""Cluster grid cells by daily speed profile, such as always slow or slow only at rush hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, hour

from tripwake.functions.columns import first_match
from tripwake.functions.geo import CELL_COLUMNS
from tripwake.operators.clustering import k_means
from tripwake.operators.tracks import speeds_by_cell
from tripwake.storage.scratch import materialize

# Inclusive hour range of each time-of-day band; all other hours count as night.
DAY_BANDS = {"morning": (6, 9), "midday": (10, 14), "evening": (15, 18)}
PROFILE_COLUMNS = (*DAY_BANDS, "night")


def daily_profiles(breadcrumb: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute each cell's mean speed per time band, filling empty bands with the cell's mean."""
    band_conditions = {
        name: hour("tstamp").between(*hours) for name, hours in DAY_BANDS.items()
    }
    mean_exprs = (
        f"nvl(avg(speed) FILTER (WHERE band = '{name}'), avg(speed)) AS {name}"
        for name in PROFILE_COLUMNS
    )
    return (
        speeds_by_cell(breadcrumb.where("tstamp IS NOT NULL"))
        .withColumn("band", first_match(band_conditions, otherwise="night"))
        .groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("n"), *map(expr, mean_exprs))
        .where(col("n") >= min_readings)
        .drop("n")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Group profiles into at most `k` clusters and add `cluster_no`, where 1 is the slowest."""
    profiles = materialize(profiles, "profiles")
    return profiles.withColumn("cluster_no", k_means(profiles, PROFILE_COLUMNS, k))
