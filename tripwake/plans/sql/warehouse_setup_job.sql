WITH trips AS (
    SELECT trip_id,
           CASE WHEN service_key NOT IN ('Weekday', 'Saturday', 'Sunday') THEN 'bad_service_key'
                WHEN direction NOT IN ('Out', 'Back') THEN 'bad_direction'
                ELSE 'loaded' END AS outcome
    FROM trip
)
SELECT table_name, outcome, count(*) AS n_rows
FROM (
    SELECT 'trip' AS table_name, outcome FROM trips
    UNION ALL
    SELECT 'breadcrumb',
           if(trip_id IS NULL OR trip_id IN (SELECT trip_id FROM trips WHERE outcome = 'loaded'),
              'loaded', 'unknown_trip')
    FROM breadcrumb
    UNION ALL
    SELECT 'stopevent', if(length(direction) > 10 OR length(service_key) > 10, 'too_long', 'loaded')
    FROM stopevent
)
GROUP BY ALL
