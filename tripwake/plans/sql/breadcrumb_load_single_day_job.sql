-- uses: message_texts, readings, reading_verdicts, single_day_readings, loaded_readings
SELECT * FROM loaded_readings
