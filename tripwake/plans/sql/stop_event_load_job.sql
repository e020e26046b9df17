-- uses: stop_texts, stop_verdicts
SELECT * FROM loaded_events
