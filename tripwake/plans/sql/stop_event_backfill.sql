-- uses: stop_texts, stop_verdicts
SELECT * EXCLUDE (age) FROM filled_events WHERE trip_id IS NOT NULL
