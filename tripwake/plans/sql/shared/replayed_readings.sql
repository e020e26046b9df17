accepted AS (
    SELECT * REPLACE (
        if(bool_or(reason <> 'ok') OVER trip, 0, flush_no) AS flush_no,
        if(bool_or(reason <> 'ok') OVER trip, epoch(tstamp), act_time) AS act_time)
    FROM reading_verdicts
    WHERE reason IN ('ok', 'other_date') AND list_contains(present, 'METERS')
      AND (gps_latitude IS NOT NULL OR gps_longitude IS NOT NULL)
    WINDOW trip AS (PARTITION BY event_no_trip)
)
