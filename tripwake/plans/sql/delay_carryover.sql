-- uses: visits
SELECT a.trip_id, p.trip_id AS previous_trip_id, a.service_date, a.train,
       p.arrive_time - p.stop_time AS inbound_delay, a.leave_time - a.stop_time AS outbound_delay,
       a.stop_time - p.stop_time AS planned_layover, a.leave_time - p.arrive_time AS actual_layover,
       (inbound_delay > 60 AND outbound_delay > 60) IS TRUE AS carried_over
FROM (
    SELECT a,
           lag(z) OVER (PARTITION BY a.service_date, a.train ORDER BY a.stop_time, a.trip_id) AS p
    FROM trip_ends WHERE a.train IS NOT NULL
)
WHERE p.trip_id IS NOT NULL
