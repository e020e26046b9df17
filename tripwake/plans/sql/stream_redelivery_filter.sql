SELECT message_id, received_at, polled_vehicle_id
FROM breadcrumb_messages
WINDOW copies AS (PARTITION BY polled_vehicle_id, payload ORDER BY received_at, message_id)
QUALIFY (epoch(received_at - lag(received_at) OVER copies) <= 3600) IS NOT TRUE
