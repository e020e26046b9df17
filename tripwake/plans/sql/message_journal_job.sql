SELECT received_at::DATE AS journal_date, regexp_replace(payload, '[\r\n]', ' ', 'g') AS line_text
FROM breadcrumb_messages
