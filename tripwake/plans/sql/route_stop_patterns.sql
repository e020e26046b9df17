-- uses: visits
WITH trips AS (
    SELECT trip_id, first(route_number ORDER BY stop_no) AS route_number,
           first(direction ORDER BY stop_no) AS direction,
           list(location_id ORDER BY stop_no) AS stops
    FROM visits GROUP BY trip_id
), ranked AS (
    SELECT route_number, direction, row_number() OVER common_first AS pattern_rank, stops,
           count(*) AS n_trips,
           count(*) / sum(count(*)) OVER (PARTITION BY route_number, direction) AS share,
           first(stops) OVER common_first AS usual
    FROM trips WHERE route_number IS NOT NULL AND direction IN (0, 1)
    GROUP BY route_number, direction, stops
    WINDOW common_first AS (PARTITION BY route_number, direction
                            ORDER BY count(*) DESC, min(trip_id))
)
SELECT * EXCLUDE (usual),
       (list_unique(usual) - len(list_intersect(usual, stops)))::BIGINT AS n_missing
FROM ranked
