accepted AS (
    SELECT *, floor(epoch(received_at) / 300) AS flush_no
    FROM readings
    WHERE event_no_trip IS NOT NULL AND tstamp IS NOT NULL
)
