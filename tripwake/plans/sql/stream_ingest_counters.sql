SELECT feed, date_trunc('minute', received_at) AS minute_start, count(*) AS n_messages,
       sum(strlen(payload))::BIGINT AS n_bytes,
       (sum(count(*)) OVER (PARTITION BY feed ORDER BY minute_start))::BIGINT AS running_total
FROM (SELECT 'breadcrumb' AS feed, * FROM breadcrumb_messages
      UNION ALL SELECT 'stop_event', * FROM stop_messages)
GROUP BY feed, minute_start
