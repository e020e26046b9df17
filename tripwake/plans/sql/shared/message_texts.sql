texts AS (SELECT * FROM breadcrumb_messages)
