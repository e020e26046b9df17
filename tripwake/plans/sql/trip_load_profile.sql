-- uses: visits, loads
SELECT visit_id, trip_id, location_id, stop_no, riders,
       greatest(alighted - came_with, 0) AS unmatched_offs,
       row_number() OVER (PARTITION BY trip_id ORDER BY riders DESC, stop_no) = 1 AS is_peak
FROM loads
