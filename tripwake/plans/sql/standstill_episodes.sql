-- uses: located, tracks
WITH instants AS (
    SELECT trip_id, tstamp, bool_and((speed >= 0 AND speed < 0.5) IS TRUE) AS halted
    FROM breadcrumb WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL GROUP BY ALL
), linked AS (
    SELECT *, (lag(halted) OVER trip AND epoch(tstamp - lag(tstamp) OVER trip) <= 60) AS continues
    FROM instants WINDOW trip AS (PARTITION BY trip_id ORDER BY tstamp)
), episodes AS (
    SELECT trip_id, tstamp,
           max(if(continues, NULL, tstamp))
               OVER (PARTITION BY trip_id ORDER BY tstamp) AS started_at
    FROM linked WHERE halted
)
SELECT trip_id, started_at, max(tstamp) AS ended_at, count(DISTINCT tstamp) AS n_instants,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM episodes LEFT JOIN tracks USING (trip_id, tstamp)
GROUP BY trip_id, started_at
HAVING epoch(ended_at - started_at) >= 30
