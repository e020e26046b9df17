"""Infer a trip's route and direction from its GPS track.

A track is represented as a set of moves, or (grid cell, heading) pairs. A line (route and
direction) is represented by the share of its labeled trips that contain each move. Each trip is
assigned the line with the highest cosine similarity. To generate candidates, each move votes for
its top-weighted lines, and the lines with the most votes are scored first. Unless the best
candidate exceeds an upper bound on all other lines, every line that shares a move with the trip is
scored too, so the result is exact.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    floor,
    hypot,
    inline,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
)

from tripwake.functions.clock import as_date
from tripwake.functions.geo import CELL_COLUMNS, grid_cell, project_to_feet
from tripwake.operators.joins import lookup_join, salted_join
from tripwake.operators.sequences import overall, previous
from tripwake.operators.tracks import CELLS_PER_DEGREE, tracks
from tripwake.operators.trips import routed_trips
from tripwake.storage.scratch import materialize

_LINE_KEYS = ["route_id", "direction"]
_MOVE_KEYS = [*CELL_COLUMNS, "heading"]

_HEADINGS = 6
# Shorter steps are GPS noise and have no heading.
_MIN_STEP_FEET = 60
_NO_HEADING = -1
# Candidate generation limits. These two affect performance only, never the result.
_LINES_PER_MOVE = 2
CANDIDATES_PER_TRIP = 3


def _extract_moves(breadcrumb: DataFrame, min_points: int) -> DataFrame:
    dx = expr("x - before.x")
    dy = expr("y - before.y")
    sector = pmod(floor(atan2(dy, dx) / math.tau * _HEADINGS), _HEADINGS)
    heading = when(hypot(dx, dy) >= _MIN_STEP_FEET, sector).otherwise(_NO_HEADING)
    return (
        tracks(breadcrumb)
        .with_columns(**project_to_feet())
        .scan(
            before=previous("x", "y"),
            n_points=overall("sum", lit(1)),
            started_at=overall("min", "tstamp"),
        )
        .rows.where(col("n_points") >= min_points)
        .withColumns({**grid_cell(CELLS_PER_DEGREE), "heading": heading})
        .select("trip_id", "started_at", *_MOVE_KEYS)
        .distinct()
    )


def _line_weights(training_moves: DataFrame) -> DataFrame:
    """Count trips per line and move, and L2-normalize each line's vector."""
    counts = training_moves.groupBy(*_LINE_KEYS, *_MOVE_KEYS).count()
    norms = counts.groupBy(_LINE_KEYS).agg(
        sqrt(F.sum(F.pow("count", 2))).alias("length")
    )
    weight = expr("CAST(count / length AS decimal(8, 7)) AS weight")
    return counts.join(norms, _LINE_KEYS).select(
        *_MOVE_KEYS, struct(*_LINE_KEYS).alias("line"), weight
    )


def _top_lines(
    df: DataFrame, partition_by: list[str], order_by: str, limit: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(partition_by).orderBy(desc(order_by), "line")
    )
    return df.withColumn("rank", rank).where(col("rank") <= limit).drop("rank")


def _candidates(moves: DataFrame, weights: DataFrame) -> DataFrame:
    """Select each trip's candidate lines by vote, down-weighting moves shared by many lines."""
    totals = weights.groupBy(_MOVE_KEYS).agg(F.sum("weight").alias("total"))
    vote = expr("CAST(try_divide(weight * weight, total) AS decimal(8, 7)) AS vote")
    move_votes = _top_lines(weights, _MOVE_KEYS, "weight", _LINES_PER_MOVE).join(
        totals, _MOVE_KEYS
    )
    move_votes = materialize(move_votes.select(*_MOVE_KEYS, "line", vote), "votes")
    trip_votes = lookup_join(
        moves, move_votes, _MOVE_KEYS, salt_by="trip_id", how="inner"
    )
    trip_votes = trip_votes.groupBy("trip_id", "line").agg(F.sum("vote").alias("votes"))
    return _top_lines(trip_votes, ["trip_id"], "votes", CANDIDATES_PER_TRIP).drop(
        "votes"
    )


def _most_similar_lines(moves: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the most similar line as `best` for each trip that shares a move with any line.

    Ties go to the line that sorts first.
    """
    similarity = F.sum("weight").alias("likeness")
    best_line = expr("min_by(line, struct(-likeness, line)) AS best")
    best_candidates = materialize(
        moves.join(_candidates(moves, weights), "trip_id")
        .join(weights, [*_MOVE_KEYS, "line"])
        .groupBy("trip_id", "line")
        .agg(similarity)
        .groupBy("trip_id")
        .agg(
            best_line,
            F.max("likeness").alias("lead"),
            collect_list("line").alias("scored"),
        ),
        "leaders",
    )

    # Summing each move's largest unscored weight gives an upper bound for all unscored lines.
    sorted_lines = expr(
        "sort_array(collect_list(struct(weight, line)), false) AS lines"
    )
    lines_by_move = materialize(weights.groupBy(_MOVE_KEYS).agg(sorted_lines), "lines")
    top_lines = lines_by_move.withColumn(
        "lines", F.slice("lines", 1, CANDIDATES_PER_TRIP + 1)
    )
    max_unscored_weight = expr(
        "get(filter(lines, it -> NOT array_contains(scored, it.line)), 0).weight"
    )
    ambiguous_trips = (
        lookup_join(
            moves.join(best_candidates, "trip_id"),
            top_lines,
            _MOVE_KEYS,
            salt_by="trip_id",
            how="inner",
        )
        .groupBy("trip_id", "lead")
        .agg(F.sum(max_unscored_weight).alias("bound"))
        .where("bound >= lead")
    )
    ambiguous_trips = materialize(ambiguous_trips.select("trip_id"), "doubtful")
    rescored = (
        salted_join(
            moves.join(ambiguous_trips, "trip_id"),
            lines_by_move,
            _MOVE_KEYS,
            salt_by="trip_id",
            how="inner",
        )
        .select("trip_id", inline("lines"))
        .groupBy("trip_id", "line")
        .agg(similarity)
        .groupBy("trip_id")
        .agg(best_line)
    )
    return (
        best_candidates.join(ambiguous_trips, "trip_id", "left_anti")
        .select("trip_id", "best")
        .union(rescored)
    )


def infer_routes(
    breadcrumb: DataFrame, trip: DataFrame, start_date: date, min_points: int = 10
) -> DataFrame:
    """Train on labeled trips before `start_date` and predict route and direction for all others.

    A trip that shares no move with the training set gets the most common line. `route_id` and
    `direction` hold the stored labels, and are null unless both are valid.
    """
    labels = routed_trips(trip).select("trip_id", *_LINE_KEYS)
    moves = materialize(
        _extract_moves(breadcrumb, min_points).join(labels, "trip_id", "left"), "moves"
    )
    is_training = col("route_id").isNotNull() & (as_date("started_at") < start_date)
    training_moves = moves.where(is_training)
    inference_moves = moves.where(~is_training)

    most_common_line = (
        training_moves.groupBy(struct(*_LINE_KEYS).alias("line"))
        .agg(count_distinct("trip_id").alias("n_trips"))
        .agg(expr("min_by(line, struct(-n_trips, line))"))
        .scalar()
    )
    weights = materialize(_line_weights(training_moves), "weights")
    return (
        inference_moves.select("trip_id", *_LINE_KEYS)
        .distinct()
        .join(
            _most_similar_lines(
                inference_moves.select("trip_id", *_MOVE_KEYS), weights
            ),
            "trip_id",
            "left",
        )
        .withColumn("best", coalesce("best", most_common_line))
        .selectExpr(
            "trip_id",
            *_LINE_KEYS,
            "best.route_id AS predicted_route_id",
            "best.direction AS predicted_direction",
        )
    )
