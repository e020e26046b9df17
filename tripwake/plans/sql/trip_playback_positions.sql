-- uses: located, tracks
WITH legs AS (
    SELECT *, lead({t: tstamp, y: latitude, x: longitude})
                  OVER (PARTITION BY trip_id ORDER BY tstamp) AS b
    FROM tracks WHERE tstamp IS DISTINCT FROM last_time
), ticks AS (
    SELECT *, date_trunc('minute', tstamp) + to_minutes(unnest([1, 2])) AS tick
    FROM legs WHERE epoch(b.t - tstamp) <= 120
)
SELECT trip_id, tstamp AS tick, latitude, longitude, false AS interpolated
FROM legs WHERE tstamp = date_trunc('minute', tstamp)
UNION ALL
SELECT trip_id, tick, latitude + (b.y - latitude) * epoch(tick - tstamp) / epoch(b.t - tstamp),
       longitude + (b.x - longitude) * epoch(tick - tstamp) / epoch(b.t - tstamp), true
FROM ticks WHERE tick < b.t
