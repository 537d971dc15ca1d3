SELECT status, count(*) AS users_count FROM users GROUP BY status
