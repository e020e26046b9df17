WITH files AS (
    SELECT *, json_valid(body) AND body SIMILAR TO '(?s)\s*\{.*' AS readable FROM vehicle_snapshots
), entries AS (
    SELECT snapshot_id, entry.key, json_array_length(entry.value) AS n
    FROM files, json_each(if(readable, body, '{}')) AS entry
    WHERE entry.type = 'ARRAY' AND entry.key IN (SELECT vehicle_id::VARCHAR FROM fleet)
)
SELECT snapshot_date, count(DISTINCT snapshot_id) AS n_files,
       count(*) FILTER (NOT readable) AS n_unreadable, count(DISTINCT key) AS n_vehicles,
       coalesce(sum(n), 0)::BIGINT AS n_readings
FROM files LEFT JOIN entries USING (snapshot_id)
GROUP BY snapshot_date
