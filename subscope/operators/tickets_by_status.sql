SELECT ticket_status, count(*) AS ticket_count FROM support_tickets GROUP BY ticket_status
