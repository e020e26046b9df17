WITH messages AS (
    SELECT received_at::DATE AS received_date, polled_vehicle_id AS vehicle_id, 'reading' AS feed
    FROM breadcrumb_messages
    UNION ALL
    SELECT received_at::DATE, polled_vehicle_id, 'stop' FROM stop_messages
)
SELECT received_date, vehicle_id, vehicle_id IN (SELECT vehicle_id FROM fleet) AS listed,
       count(*) FILTER (feed = 'reading') AS n_readings,
       count(*) FILTER (feed = 'stop') AS n_stop_events
FROM (
    SELECT * FROM messages
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT received_date) FROM messages)), vehicle_id, NULL FROM fleet
)
GROUP BY received_date, vehicle_id
