spans AS (
    SELECT trip_id, min(tstamp) AS started_at, max(tstamp) AS ended_at
    FROM breadcrumb WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL GROUP BY trip_id
)
