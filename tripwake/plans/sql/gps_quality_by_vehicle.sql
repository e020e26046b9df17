-- uses: staged
SELECT vehicle_id, midnight::DATE AS service_date, count(*) AS n_readings,
       count(*) FILTER (gps_latitude IS NULL AND gps_longitude IS NULL) AS n_no_position,
       count(*) FILTER ((gps_latitude IS NULL) <> (gps_longitude IS NULL)) AS n_half_position,
       count(*) FILTER (gps_latitude NOT BETWEEN 45.2 AND 45.7
                        OR gps_longitude NOT BETWEEN -124 AND -122) AS n_out_of_area,
       count(*) FILTER (gps_satellites NOT BETWEEN 0 AND 12) AS n_bad_satellites,
       avg(gps_satellites) FILTER (gps_satellites BETWEEN 0 AND 12) AS mean_satellites,
       median(gps_hdop) FILTER (isfinite(gps_hdop)) AS median_hdop
FROM dated WHERE vehicle_id IS NOT NULL AND midnight IS NOT NULL
GROUP BY ALL
