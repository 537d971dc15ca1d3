WITH t AS (SELECT user_id, CAST(sum(session_duration_minutes) AS BIGINT) AS total_minutes FROM usage_logs GROUP BY user_id)
SELECT user_id, total_minutes, CAST(rank() OVER (ORDER BY total_minutes DESC NULLS LAST) AS BIGINT) AS user_rank FROM t
