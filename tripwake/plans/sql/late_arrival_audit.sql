-- uses: staged
SELECT vehicle_id, count(*) AS n_readings, count(*) FILTER (lag > 0) AS n_late,
       count(*) FILTER (lag > 1000) AS n_beyond_flush, max(lag) AS max_lag_seconds,
       sum(lag)::BIGINT AS total_lag_seconds
FROM (
    SELECT vehicle_id, greatest(0, epoch(max(tstamp) OVER earlier - tstamp))::BIGINT AS lag
    FROM staged WHERE vehicle_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY vehicle_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY vehicle_id
