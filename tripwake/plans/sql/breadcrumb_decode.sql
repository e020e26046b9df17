-- uses: message_texts, readings
SELECT m.message_id, r.message_id IS NOT NULL AS well_formed, vehicle_id, event_no_trip,
       event_no_stop, act_time, gps_latitude, gps_longitude, meters, opd_date, gps_satellites,
       gps_hdop, tstamp,
       if(well_formed, coalesce(array_to_string([
           key FOR key IN ['ACT_TIME', 'EVENT_NO_STOP', 'EVENT_NO_TRIP', 'GPS_HDOP', 'GPS_LATITUDE',
                           'GPS_LONGITUDE', 'GPS_SATELLITES', 'METERS', 'OPD_DATE', 'VEHICLE_ID']
           IF NOT list_contains(present, key)], ','), ''), NULL) AS absent_keys
FROM breadcrumb_messages AS m LEFT JOIN readings AS r ON m.message_id = r.message_id
