-- uses: message_texts, readings, unchecked_readings, loaded_readings
SELECT * REPLACE (coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude)
FROM loaded_readings
