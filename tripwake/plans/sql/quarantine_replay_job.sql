-- uses: message_texts, readings, reading_verdicts, replayed_readings, loaded_readings
SELECT * FROM loaded_readings
UNION ALL BY NAME
SELECT * FROM breadcrumb ANTI JOIN (
    SELECT * FROM loaded_readings
    WHERE trip_id IN (SELECT event_no_trip FROM accepted WHERE reason <> 'ok')
) USING (trip_id, tstamp)
