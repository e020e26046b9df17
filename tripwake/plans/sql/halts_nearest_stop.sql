-- uses: located
WITH stops AS (
    SELECT location_id, median(x_coordinate) AS stop_x, median(y_coordinate) AS stop_y
    FROM stop_visits
    WHERE location_id IS NOT NULL AND isfinite(x_coordinate) AND isfinite(y_coordinate)
    GROUP BY location_id
), halts AS (
    SELECT DISTINCT trip_id, tstamp, latitude, longitude,
           7640000 + (longitude + 122.7) * 255700 AS x, 680000 + (latitude - 45.5) * 364800 AS y
    FROM located WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL AND speed >= 0 AND speed < 0.5
)
SELECT trip_id, tstamp, latitude, longitude, location_id,
       sqrt((x - stop_x) ** 2 + (y - stop_y) ** 2) AS distance_feet
FROM halts LEFT JOIN stops ON sqrt((x - stop_x) ** 2 + (y - stop_y) ** 2) <= 150
QUALIFY row_number() OVER (
    PARTITION BY trip_id, tstamp, latitude, longitude ORDER BY distance_feet, location_id) = 1
