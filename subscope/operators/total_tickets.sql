SELECT count(*) AS total_tickets FROM support_tickets
