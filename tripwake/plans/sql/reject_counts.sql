-- uses: message_texts, readings, reading_verdicts, stop_texts, stop_verdicts
WITH per_vehicle AS (
    SELECT feed, received_at::DATE AS received_date, reason, polled_vehicle_id, count(*) AS n
    FROM (
        SELECT 'breadcrumb' AS feed, received_at, reason, polled_vehicle_id FROM reading_verdicts
        UNION ALL
        SELECT 'stop_event', received_at, reason, polled_vehicle_id
        FROM stop_verdicts WHERE purpose = 'enrich'
    )
    GROUP BY ALL
)
SELECT feed, received_date, reason, sum(n)::BIGINT AS n_messages, count(*) AS n_vehicles,
       sum(n) / sum(sum(n)) OVER (PARTITION BY feed, received_date) AS share,
       first(polled_vehicle_id ORDER BY n DESC, polled_vehicle_id) AS worst_vehicle_id
FROM per_vehicle
GROUP BY feed, received_date, reason
