reading_fields AS (
    SELECT *,
           try_cast(j ->> 'VEHICLE_ID' AS BIGINT) AS vehicle_id,
           try_cast(j ->> 'EVENT_NO_TRIP' AS BIGINT) AS event_no_trip,
           try_cast(j ->> 'EVENT_NO_STOP' AS BIGINT) AS event_no_stop,
           try_cast(j ->> 'ACT_TIME' AS INTEGER) AS act_time,
           try_cast(j ->> 'GPS_LATITUDE' AS DOUBLE) AS gps_latitude,
           try_cast(j ->> 'GPS_LONGITUDE' AS DOUBLE) AS gps_longitude,
           try_cast(j ->> 'METERS' AS DOUBLE) AS meters,
           j ->> 'OPD_DATE' AS opd_date,
           try_cast(j ->> 'GPS_SATELLITES' AS DOUBLE) AS gps_satellites,
           try_cast(j ->> 'GPS_HDOP' AS DOUBLE) AS gps_hdop,
           if(opd_date SIMILAR TO '\d\d[A-Za-z]{3}\d{4}(:\d\d){3}',
              try_strptime(opd_date, '%d%b%Y:%H:%M:%S'), NULL) AS midnight
    FROM (SELECT *, if(json_valid(payload), payload, 'null')::JSON AS j FROM texts)
),
readings AS (
    SELECT *, midnight + to_seconds(act_time) AS tstamp, json_keys(j) AS present
    FROM reading_fields
    WHERE json_type(j) = 'OBJECT'
      AND (opd_date IS NULL OR midnight IS NOT NULL)
      AND list_bool_and([
          coalesce(json_type(j, field[1]), 'NULL') = 'NULL'
              OR json_type(j, field[1]) IN ('BIGINT', 'UBIGINT') AND field[2] IS NOT NULL
          FOR field IN [('VEHICLE_ID', vehicle_id), ('EVENT_NO_TRIP', event_no_trip),
                        ('EVENT_NO_STOP', event_no_stop), ('ACT_TIME', act_time)]])
      AND list_bool_and([
          coalesce(json_type(j, field[1]), 'NULL') = 'NULL'
              OR json_type(j, field[1]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(field[2])
          FOR field IN [('GPS_LATITUDE', gps_latitude), ('GPS_LONGITUDE', gps_longitude),
                        ('METERS', meters), ('GPS_SATELLITES', gps_satellites),
                        ('GPS_HDOP', gps_hdop)]])
)
