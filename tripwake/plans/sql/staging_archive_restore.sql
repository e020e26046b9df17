-- uses: staged
SELECT midnight::DATE AS archive_date, vehicle_id, event_no_trip, event_no_stop, act_time,
       gps_latitude, gps_longitude, meters, nullif(opd_date, '') AS opd_date,
       gps_satellites, gps_hdop
FROM dated
