-- uses: visits
WITH RECURSIVE hub AS (
    SELECT location_id FROM visits GROUP BY 1 ORDER BY count(*) DESC, location_id LIMIT 1
), rides AS (
    SELECT a.service_date, a.location_id, a.leave_time, b.location_id AS target, b.arrive_time
    FROM hops WHERE a.service_date = b.service_date AND b.arrive_time > a.leave_time
), reached AS (
    SELECT DISTINCT service_date, (SELECT location_id FROM hub) AS location_id,
           25200::BIGINT AS at_time
    FROM visits
    UNION
    SELECT service_date, target, arrive_time
    FROM reached JOIN rides USING (service_date, location_id) WHERE at_time <= leave_time
)
SELECT service_date, location_id, min(at_time) AS earliest_time FROM reached GROUP BY ALL
