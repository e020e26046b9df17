-- uses: message_texts, readings, reading_verdicts, checked_readings, loaded_readings
SELECT * FROM loaded_readings
