-- uses: spans
WITH covered AS (
    SELECT *, started_at::DATE AS usage_date,
           max(ended_at) OVER (PARTITION BY vehicle_id, usage_date ORDER BY started_at, trip_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM spans JOIN trip USING (trip_id) WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, usage_date, count(*) AS n_trips, min(started_at) AS first_start,
       max(ended_at) AS last_end, epoch(last_end - first_start) - sum(pause) AS busy_seconds,
       sum(pause) AS idle_seconds, count(*) FILTER (started_at < busy_until) AS n_overlapping
FROM (SELECT *, greatest(0, epoch(started_at - busy_until)) AS pause FROM covered)
GROUP BY vehicle_id, usage_date
