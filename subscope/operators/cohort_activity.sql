WITH c AS (SELECT user_id, min(start_date) AS first_start FROM subscriptions GROUP BY user_id)
SELECT strftime(c.first_start, '%Y-%m') AS cohort_month, strftime(u.activity_date, '%Y-%m') AS activity_month,
       count(DISTINCT u.user_id) AS active_users
FROM usage_logs u JOIN c ON c.user_id = u.user_id
GROUP BY 1, 2 ORDER BY 1, 2
