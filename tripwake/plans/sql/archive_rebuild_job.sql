-- uses: message_texts, readings, reading_verdicts, archived_readings, loaded_readings
SELECT * FROM loaded_readings
UNION ALL BY NAME
SELECT * FROM breadcrumb ANTI JOIN loaded_readings USING (trip_id, tstamp)
