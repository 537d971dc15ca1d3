SELECT 'vw_active_subscriptions' AS view_name, (SELECT count(*) FROM (SELECT subscription_id, user_id, plan_id, start_date, auto_renew FROM subscriptions
WHERE subscription_status = 'Active')) AS row_count
UNION ALL
SELECT 'vw_user_subscription_plan' AS view_name, (SELECT count(*) FROM (SELECT u.user_id, u.signup_date, u.country, u.acquisition_channel, s.subscription_id,
       s.subscription_status, pl.plan_name, pl.price
FROM subscriptions s JOIN users u ON u.user_id = s.user_id JOIN plans pl ON pl.plan_id = s.plan_id)) AS row_count
UNION ALL
SELECT 'vw_successful_payments' AS view_name, (SELECT count(*) FROM (SELECT payment_id, subscription_id, payment_date, amount FROM payments WHERE payment_status = 'Success')) AS row_count
UNION ALL
SELECT 'vw_monthly_revenue' AS view_name, (SELECT count(*) FROM (SELECT strftime(payment_date, '%Y-%m') AS revenue_month, CAST(sum(amount) AS BIGINT) AS total_revenue FROM (SELECT * FROM payments WHERE payment_status = 'Success') p GROUP BY 1)) AS row_count
UNION ALL
SELECT 'vw_churn_details' AS view_name, (SELECT count(*) FROM (SELECT s.subscription_id, s.user_id, c.cancellation_date, c.cancellation_reason
FROM cancellations c JOIN subscriptions s ON s.subscription_id = c.subscription_id)) AS row_count
UNION ALL
SELECT 'vw_user_engagement' AS view_name, (SELECT count(*) FROM (SELECT user_id, count(*) AS total_sessions, CAST(sum(session_duration_minutes) AS BIGINT) AS total_minutes,
       max(activity_date) AS last_activity_date FROM usage_logs GROUP BY user_id)) AS row_count
UNION ALL
SELECT 'vw_plan_change_history' AS view_name, (SELECT count(*) FROM (SELECT c.subscription_id, c.change_date, c.change_type, o.plan_name AS old_plan, n.plan_name AS new_plan
FROM plan_changes c JOIN plans o ON o.plan_id = c.old_plan_id JOIN plans n ON n.plan_id = c.new_plan_id)) AS row_count
UNION ALL
SELECT 'vw_country_revenue' AS view_name, (SELECT count(*) FROM (SELECT u.country, CAST(sum(p.amount) AS BIGINT) AS revenue
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p
JOIN subscriptions s ON s.subscription_id = p.subscription_id
JOIN users u ON u.user_id = s.user_id
GROUP BY u.country)) AS row_count
