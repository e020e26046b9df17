-- uses: located, tracks
WITH zoned AS (
    SELECT *, 2 * 6371000 * asin(sqrt(sin(radians(latitude - 45.5) / 2) ** 2
                  + cos(radians(latitude)) * cos(radians(45.5))
                  * sin(radians(longitude + 122.7) / 2) ** 2)) > 600 AS outside
    FROM tracks
), counted AS (
    SELECT *, sum(outside::INTEGER) OVER (PARTITION BY trip_id ORDER BY point_no) AS n_before,
           sum(outside::INTEGER) OVER (PARTITION BY trip_id) AS n_outside
    FROM zoned
)
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY n_before) AS pass_no, route_id,
       min(tstamp) AS entered_at, max(tstamp) AS left_at, count(*) AS n_points,
       n_before > 0 AND n_before < n_outside AS complete
FROM counted LEFT JOIN trip USING (trip_id)
WHERE NOT outside
GROUP BY trip_id, route_id, n_before, n_outside
