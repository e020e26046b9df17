-- uses: message_texts, readings, reading_verdicts, checked_readings, stop_texts, stop_verdicts
WITH dates AS (
    SELECT event_no_trip AS trip_id,
           first(midnight ORDER BY received_at, message_id)::DATE AS service_date
    FROM accepted GROUP BY 1
), numbers AS (
    SELECT message_id, map_from_entries(list((key, try_cast(whole AS INTEGER)))) AS small,
           map_from_entries(list((key, if(
               text SIMILAR TO '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
               AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)))) AS number
    FROM stop_members GROUP BY message_id
)
SELECT service_date, trip_id, whole['vehicle_number'] AS vehicle_number,
       small['leave_time'] AS leave_time, whole['train'] AS train,
       whole['route_number'] AS route_number, small['direction'] AS direction,
       text['service_key'] AS service_key, whole['trip_number'] AS trip_number,
       small['stop_time'] AS stop_time, small['arrive_time'] AS arrive_time,
       small['dwell'] AS dwell, whole['location_id'] AS location_id, small['door'] AS door,
       small['lift'] AS lift, small['ons'] AS ons, small['offs'] AS offs,
       text['estimated_load'] AS estimated_load, small['maximum_speed'] AS maximum_speed,
       number['train_mileage'] AS train_mileage, number['pattern_distance'] AS pattern_distance,
       number['location_distance'] AS location_distance, number['x_coordinate'] AS x_coordinate,
       number['y_coordinate'] AS y_coordinate, small['data_source'] AS data_source,
       small['schedule_status'] AS schedule_status
FROM stop_texts JOIN numbers USING (message_id) JOIN dates ON whole['trip_id'] = trip_id
WHERE message_id IN (SELECT message_id FROM filled_events)
  AND location_id IS NOT NULL AND stop_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id, location_id, stop_time ORDER BY received_at DESC, message_id DESC) = 1
