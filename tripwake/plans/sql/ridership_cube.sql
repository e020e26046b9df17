-- uses: visits
SELECT route_number, location_id, floor(stop_time / 3600)::INTEGER AS service_hour,
       count(*) AS n_visits, count(DISTINCT trip_id) AS n_trips, sum(boarded)::BIGINT AS boardings,
       sum(alighted)::BIGINT AS alightings,
       sum(if(lift BETWEEN 0 AND 100, lift, 0))::BIGINT AS lift_uses
FROM visits WHERE route_number IS NOT NULL
GROUP BY CUBE (route_number, location_id, service_hour)
HAVING n_visits > 0
