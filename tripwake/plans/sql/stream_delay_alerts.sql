WITH in_order AS (
    SELECT *, arrive_time::BIGINT - stop_time AS delay_seconds, delay_seconds > 300 AS late
    FROM stop_visits WHERE trip_id IS NOT NULL AND delay_seconds IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY trip_id ORDER BY visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (stop_time <= max(stop_time) OVER earlier) IS NOT TRUE
), states AS (
    SELECT *, sum(late::INTEGER) OVER (PARTITION BY trip_id ORDER BY visit_id ROWS 2 PRECEDING) = 3
                  AS alerted
    FROM in_order
)
SELECT visit_id, trip_id, location_id, delay_seconds, if(alerted, 'raised', 'cleared') AS alert
FROM states
QUALIFY alerted <> lag(alerted, 1, false) OVER (PARTITION BY trip_id ORDER BY visit_id)
