-- uses: located, tracks
SELECT trip_id, last_time AS lost_at, tstamp AS regained_at,
       epoch(tstamp - last_time) AS gap_seconds, last_latitude AS latitude,
       last_longitude AS longitude, step_meters AS gap_meters
FROM tracks WHERE gap_seconds > 60
