SELECT feature_used, count(*) AS usage_count FROM usage_logs GROUP BY feature_used ORDER BY usage_count DESC
