-- uses: stop_texts
WITH numbers AS (
    SELECT message_id, key, text,
           CASE WHEN key NOT SIMILAR TO '.*_(mileage|distance|coordinate)' THEN whole
                WHEN text SIMILAR TO '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
                    AND isfinite(try_cast(text AS DOUBLE))
                    THEN try_cast(text AS DOUBLE) END AS value
    FROM stop_members WHERE key NOT IN ('service_key', 'estimated_load')
), converted AS (
    SELECT message_id, map_from_entries(list((key, value))) AS number,
           string_agg(key, ',' ORDER BY key) FILTER (text IS NOT NULL AND value IS NULL) AS bad
    FROM numbers GROUP BY message_id
), decoded AS (
    SELECT message_id, whole['trip_id'] AS trip_id, whole['vehicle_id'] AS vehicle_id,
           whole['vehicle_number'] AS vehicle_number, whole['route_number'] AS route_number,
           whole['train'] AS train, whole['trip_number'] AS trip_number,
           whole['location_id'] AS location_id, whole['direction'] AS direction,
           whole['stop_time'] AS stop_time, whole['arrive_time'] AS arrive_time,
           whole['leave_time'] AS leave_time, whole['dwell'] AS dwell, whole['door'] AS door,
           whole['lift'] AS lift, whole['ons'] AS ons, whole['offs'] AS offs,
           whole['maximum_speed'] AS maximum_speed, whole['data_source'] AS data_source,
           whole['schedule_status'] AS schedule_status, number['train_mileage'] AS train_mileage,
           number['pattern_distance'] AS pattern_distance,
           number['location_distance'] AS location_distance,
           number['x_coordinate'] AS x_coordinate, number['y_coordinate'] AS y_coordinate,
           text['service_key'] AS service_key, text['estimated_load'] AS estimated_load,
           coalesce(bad, '') AS bad_fields
    FROM stop_texts LEFT JOIN converted USING (message_id) WHERE well_formed
)
SELECT message_id, well_formed, decoded.* EXCLUDE (message_id)
FROM stop_texts LEFT JOIN decoded USING (message_id)
