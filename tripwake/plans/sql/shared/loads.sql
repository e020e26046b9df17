loads AS (
    WITH RECURSIVE ride AS (
        SELECT trip_id, stop_no, 0::BIGINT AS came_with, boarded::BIGINT AS riders
        FROM visits WHERE stop_no = 1
        UNION ALL
        SELECT v.trip_id, v.stop_no, riders, greatest(riders - alighted, 0) + boarded
        FROM ride JOIN visits AS v ON v.trip_id = ride.trip_id AND v.stop_no = ride.stop_no + 1
    )
    SELECT * FROM ride JOIN visits USING (trip_id, stop_no)
)
