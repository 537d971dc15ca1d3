SELECT country, count(*) AS users_count FROM users GROUP BY country ORDER BY users_count DESC
