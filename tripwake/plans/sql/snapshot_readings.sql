-- uses: snapshot_texts, readings
SELECT snapshot_id, vehicle_key, record_no, present IS NOT NULL AS well_formed,
       event_no_trip AS trip_id, tstamp, meters,
       gps_latitude AS latitude, gps_longitude AS longitude
FROM texts LEFT JOIN readings USING (snapshot_id, vehicle_key, record_no)
