accepted AS (SELECT * FROM reading_verdicts WHERE reason = 'ok')
