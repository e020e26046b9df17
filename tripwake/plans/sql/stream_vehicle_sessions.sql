-- uses: staged
WITH gaps AS (
    SELECT *, epoch(tstamp - lag(tstamp) OVER (PARTITION BY vehicle_id ORDER BY tstamp)) AS gap
    FROM staged WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, started_at, max(tstamp) AS ended_at, count(*) AS n_readings,
       count(*) FILTER (latitude IS NULL AND longitude IS NULL) AS n_no_position
FROM (
    SELECT *, max(if(gap <= 600, NULL, tstamp))
                  OVER (PARTITION BY vehicle_id ORDER BY tstamp) AS started_at
    FROM gaps
)
GROUP BY ALL
