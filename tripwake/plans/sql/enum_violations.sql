WITH coded AS (
    SELECT 'trip' AS table_name, trip_id, service_key, direction FROM trip
    UNION ALL
    SELECT 'stopevent', trip_id, service_key, direction FROM stopevent
)
SELECT table_name, column_name, bad_value, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips
FROM (
    SELECT table_name, trip_id, 'service_key' AS column_name, service_key AS bad_value
    FROM coded WHERE service_key NOT IN ('Weekday', 'Saturday', 'Sunday')
    UNION ALL
    SELECT table_name, trip_id, 'direction', direction
    FROM coded WHERE direction NOT IN ('Out', 'Back')
)
GROUP BY ALL
