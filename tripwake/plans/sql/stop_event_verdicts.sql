-- uses: stop_texts, stop_verdicts
SELECT message_id, flush_no, reason FROM stop_verdicts WHERE purpose = 'enrich'
