WITH objects AS (
    SELECT feed, received_at::DATE AS received_date, payload,
           count(*) OVER (PARTITION BY feed, received_date) AS n_objects
    FROM (SELECT 'breadcrumb' AS feed, * FROM breadcrumb_messages
          UNION ALL SELECT 'stop_event', * FROM stop_messages)
    WHERE json_valid(payload) AND payload SIMILAR TO '(?s)\s*\{.*'
)
SELECT feed, received_date, member.key AS key_name,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
       count(*) AS n_messages, count(*) / max(n_objects) AS share
FROM objects, json_each(payload) AS member
GROUP BY ALL
