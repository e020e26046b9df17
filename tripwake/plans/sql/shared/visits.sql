visits AS (
    SELECT * REPLACE (stop_time::BIGINT AS stop_time, arrive_time::BIGINT AS arrive_time,
                      leave_time::BIGINT AS leave_time),
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_time, location_id) AS stop_no,
           count(*) OVER (PARTITION BY trip_id) AS n_stops,
           if(ons BETWEEN 0 AND 100, ons, 0) AS boarded,
           if(offs BETWEEN 0 AND 100, offs, 0) AS alighted
    FROM (
        SELECT * FROM stop_visits
        WHERE trip_id IS NOT NULL AND location_id IS NOT NULL AND stop_time IS NOT NULL
        QUALIFY visit_id = max(visit_id) OVER (PARTITION BY trip_id, location_id, stop_time)
    )
),
hops AS (
    SELECT a, b FROM visits AS a JOIN visits AS b
      ON a.trip_id = b.trip_id AND a.stop_no + 1 = b.stop_no
),
trip_ends AS (
    SELECT a, z FROM visits AS a JOIN visits AS z ON a.trip_id = z.trip_id
    WHERE a.stop_no = 1 AND z.stop_no = z.n_stops
)
