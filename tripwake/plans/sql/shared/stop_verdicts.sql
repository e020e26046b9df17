screened_stops AS (
    SELECT message_id, received_at, polled_vehicle_id, purpose,
           floor(epoch(received_at) / if(purpose = 'load', 10, 500))::BIGINT AS flush_no,
           whole['vehicle_number'] AS vehicle_number, whole['route_number'] AS route_number,
           whole['trip_id'] AS trip_id, text['service_key'] AS code,
           if(text['direction'] = '0', 'Out', 'Back') AS direction,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN text['direction'] IS NULL THEN 'missing_direction'
                WHEN text['trip_number'] IS NULL THEN 'missing_trip_number'
                WHEN code IS NULL THEN 'missing_service_key'
                WHEN purpose = 'enrich' AND text['route_number'] IS NULL THEN 'missing_route_number'
                WHEN text['direction'] NOT IN ('0', '1') THEN 'bad_direction'
                WHEN code NOT IN ('M', 'S', 'U', 'W') THEN 'bad_service_key' END AS early_reason,
           CASE WHEN whole['arrive_time'] > whole['leave_time'] THEN 'arrive_after_leave'
                WHEN (text['x_coordinate'] IS NULL) <> (text['y_coordinate'] IS NULL)
                    THEN 'lone_coordinate'
                ELSE 'ok' END AS late_reason
    FROM (SELECT *, unnest(['load', 'enrich']) AS purpose FROM stop_texts)
),
stop_verdicts AS (
    SELECT *,
           CASE code WHEN 'S' THEN 'Saturday' WHEN 'U' THEN 'Sunday'
               ELSE if(code = 'M' AND purpose = 'load', 'M', 'Weekday') END AS service_key,
           coalesce(early_reason,
                    if(code <> first(code) OVER arrivals,
                       'other_service_key', late_reason)) AS reason
    FROM screened_stops
    WINDOW arrivals AS (
        PARTITION BY purpose, early_reason, flush_no ORDER BY received_at, message_id)
),
loaded_events AS (
    SELECT vehicle_number, route_number, direction, service_key, trip_id
    FROM stop_verdicts WHERE purpose = 'load' AND reason = 'ok'
),
filled_events AS (
    SELECT message_id, flush_no,
           last_value(vehicle_number IGNORE NULLS) OVER backwards AS vehicle_number,
           last_value(route_number IGNORE NULLS) OVER backwards AS route_number,
           direction, service_key, trip_id,
           row_number() OVER (ORDER BY received_at DESC, message_id DESC) AS age
    FROM stop_verdicts WHERE purpose = 'enrich' AND reason = 'ok'
    WINDOW backwards AS (
        PARTITION BY flush_no, trip_id, if(trip_id IS NULL, message_id, NULL)
        ORDER BY received_at DESC, message_id DESC)
),
trip_updates AS (
    SELECT trip_id, vehicle_number AS vehicle_id, arg_min(route_number, age) AS new_route,
           arg_min(service_key, age) AS new_service_key, arg_min(direction, age) AS new_direction
    FROM filled_events GROUP BY ALL
)
