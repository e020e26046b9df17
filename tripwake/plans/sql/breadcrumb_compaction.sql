SELECT tstamp::DATE AS reading_date, count(*) AS rows_before,
       count(*) FILTER (latitude = 0 OR longitude = 0) AS n_placeholders,
       count(DISTINCT (tstamp, nullif(latitude, 0), nullif(longitude, 0), speed, trip_id))
           AS rows_after,
       count(DISTINCT trip_id) AS n_trips
FROM breadcrumb GROUP BY 1
