-- uses: visits, loads
WITH RECURSIVE shares AS (
    SELECT *, if(stop_no = n_stops OR alighted >= came_with, 1, alighted / came_with) AS leaving
    FROM loads
), journeys AS (
    SELECT trip_id, stop_no, location_id AS origin_id, location_id AS destination_id,
           boarded::DOUBLE AS aboard, 0::DOUBLE AS arrived
    FROM shares WHERE boarded > 0
    UNION ALL
    SELECT s.trip_id, s.stop_no, origin_id, location_id, aboard * (1 - leaving), aboard * leaving
    FROM journeys AS j JOIN shares AS s ON s.trip_id = j.trip_id AND s.stop_no = j.stop_no + 1
    WHERE aboard > 0
)
SELECT origin_id, destination_id, sum(arrived) AS riders
FROM journeys GROUP BY ALL HAVING riders > 0.000001
