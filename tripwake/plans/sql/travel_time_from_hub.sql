-- uses: visits
WITH RECURSIVE links AS (
    SELECT a.location_id AS source, b.location_id AS target,
           median(b.arrive_time - a.arrive_time) AS cost
    FROM hops WHERE a.location_id <> b.location_id AND b.arrive_time > a.arrive_time GROUP BY ALL
), labels AS (
    (SELECT location_id, 0::DOUBLE AS seconds, 0::BIGINT AS n_links, true AS improved
     FROM visits GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
    UNION ALL
    SELECT * FROM (
        SELECT * FROM (
            SELECT location_id, seconds, n_links, false AS improved FROM labels
            UNION ALL
            SELECT target, seconds + cost, n_links + 1, true
            FROM labels JOIN links ON source = location_id WHERE improved
        )
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY seconds, n_links, improved) = 1
    )
    QUALIFY bool_or(improved) OVER ()
)
SELECT location_id, min(seconds) AS travel_seconds, arg_min(n_links, (seconds, n_links)) AS n_links
FROM (SELECT DISTINCT location_id FROM visits) LEFT JOIN labels USING (location_id)
GROUP BY location_id
