-- uses: spans
SELECT route_id, direction,
       row_number() OVER (
           PARTITION BY route_id, direction ORDER BY duration_seconds DESC, trip_id) AS trip_rank,
       trip_id, started_at, duration_seconds,
       median(duration_seconds) OVER (PARTITION BY route_id, direction) AS median_seconds
FROM (SELECT *, epoch(ended_at - started_at) AS duration_seconds FROM spans)
JOIN trip USING (trip_id)
WHERE route_id IS NOT NULL AND direction IN ('Out', 'Back')
QUALIFY trip_rank <= 3
