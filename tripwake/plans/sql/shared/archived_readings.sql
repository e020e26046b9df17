accepted AS (
    SELECT * REPLACE (0 AS flush_no, tstamp AS act_time) FROM reading_verdicts WHERE reason = 'ok'
)
