SELECT CAST(sum(date_diff('day', created_date, resolved_date)) // count(*) AS BIGINT) AS avg_resolution_days
FROM support_tickets WHERE resolved_date IS NOT NULL
