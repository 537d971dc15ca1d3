SELECT usage_id, user_id, activity_date, feature_used, session_duration_minutes FROM usage_logs
