SELECT issue_type, count(*) AS tickets, count(resolved_date) AS resolved_tickets,
       CAST(sum(date_diff('day', created_date, resolved_date)) // count(resolved_date) AS BIGINT) AS avg_resolution_days
FROM support_tickets GROUP BY issue_type
