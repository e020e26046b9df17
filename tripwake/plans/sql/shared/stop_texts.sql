stop_members AS (
    SELECT message_id, member.key, member.type, member.value ->> '$' AS text,
           if(text SIMILAR TO '[\s\v]*[+-]?\d+[\s\v]*', try_cast(text AS BIGINT), NULL) AS whole
    FROM stop_messages, json_each(if(json_valid(payload), payload, '{}')) AS member
    WHERE member.key IN (
        'vehicle_number', 'leave_time', 'train', 'route_number', 'direction', 'service_key',
        'trip_number', 'stop_time', 'arrive_time', 'dwell', 'location_id', 'door', 'lift', 'ons',
        'offs', 'estimated_load', 'maximum_speed', 'train_mileage', 'pattern_distance',
        'location_distance', 'x_coordinate', 'y_coordinate', 'data_source', 'schedule_status',
        'vehicle_id', 'trip_id')
),
stop_texts AS (
    SELECT stop_messages.*, text, whole,
           json_type(if(json_valid(payload), payload, 'null')) = 'OBJECT'
               AND all_text IS NOT FALSE AS well_formed
    FROM stop_messages LEFT JOIN (
        SELECT message_id, bool_and(type IN ('VARCHAR', 'NULL')) AS all_text,
               map_from_entries(list((key, text))) AS text,
               map_from_entries(list((key, whole))) AS whole
        FROM stop_members GROUP BY message_id
    ) USING (message_id)
)
