SELECT CAST(sum(session_duration_minutes) // count(session_duration_minutes) AS BIGINT) AS avg_session_minutes FROM usage_logs
