-- uses: spans
SELECT tstamp, count(*) FILTER (change = 1) AS n_started, count(*) FILTER (change = -1) AS n_ended,
       (sum(sum(change)) OVER (ORDER BY tstamp))::BIGINT AS n_active
FROM (
    SELECT unnest([started_at, ended_at]) AS tstamp, unnest([1, -1]) AS change
    FROM spans WHERE started_at < ended_at
)
GROUP BY tstamp
