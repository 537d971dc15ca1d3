SELECT user_id, count(*) AS total_sessions, CAST(sum(session_duration_minutes) AS BIGINT) AS total_minutes,
       max(activity_date) AS last_activity_date FROM usage_logs GROUP BY user_id
