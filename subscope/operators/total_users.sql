SELECT count(*) AS total_users FROM users
