-- uses: message_texts, readings, reading_verdicts
SELECT message_id, flush_no, reason FROM reading_verdicts
