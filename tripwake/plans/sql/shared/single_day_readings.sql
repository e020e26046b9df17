accepted AS (
    SELECT * FROM distinct_readings
    WHERE early_reason IS NULL
    QUALIFY opd_date = first(opd_date) OVER (ORDER BY received_at, message_id)
        AND list_contains(present, 'METERS')
)
