WITH s AS (SELECT user_id, count(*) AS sessions FROM usage_logs GROUP BY user_id),
r AS (SELECT user_id, sessions, ntile(5) OVER (ORDER BY sessions DESC, user_id) AS bucket FROM s)
SELECT user_id, sessions FROM r WHERE bucket = 1
