SELECT 'orphan_subscriptions' AS check_name, (SELECT * FROM (SELECT count(*) AS orphan_subscriptions FROM subscriptions s
LEFT JOIN users u ON u.user_id = s.user_id WHERE u.user_id IS NULL)) AS offending
UNION ALL
SELECT 'orphan_payments' AS check_name, (SELECT * FROM (SELECT count(*) AS orphan_payments FROM payments p
LEFT JOIN subscriptions s ON s.subscription_id = p.subscription_id WHERE s.subscription_id IS NULL)) AS offending
UNION ALL
SELECT 'invalid_subscription_dates' AS check_name, (SELECT * FROM (SELECT count(*) AS invalid_subscription_dates FROM subscriptions WHERE end_date < start_date)) AS offending
UNION ALL
SELECT 'early_payments' AS check_name, (SELECT * FROM (SELECT count(*) AS early_payments FROM payments p
JOIN subscriptions s ON s.subscription_id = p.subscription_id WHERE p.payment_date < s.start_date)) AS offending
UNION ALL
SELECT 'missing_cancellations' AS check_name, (SELECT * FROM (SELECT count(*) AS missing_cancellations FROM subscriptions s
WHERE s.subscription_status = 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM cancellations c WHERE c.subscription_id = s.subscription_id))) AS offending
UNION ALL
SELECT 'invalid_cancellation_status' AS check_name, (SELECT * FROM (SELECT count(*) AS invalid_cancellation_status FROM cancellations c
JOIN subscriptions s ON s.subscription_id = c.subscription_id WHERE s.subscription_status <> 'Cancelled')) AS offending
UNION ALL
SELECT 'zero_amount_success_payments' AS check_name, (SELECT * FROM (SELECT count(*) AS zero_amount_success_payments FROM payments WHERE payment_status = 'Success' AND amount = 0)) AS offending
UNION ALL
SELECT 'negative_payments' AS check_name, (SELECT * FROM (SELECT count(*) AS negative_payments FROM payments WHERE amount < 0)) AS offending
UNION ALL
SELECT 'duplicate_payment_groups' AS check_name, (SELECT * FROM (SELECT count(*) AS duplicate_payment_groups FROM (
  SELECT subscription_id, payment_date, amount FROM payments GROUP BY 1, 2, 3 HAVING count(*) > 1))) AS offending
UNION ALL
SELECT 'inactive_users_with_usage' AS check_name, (SELECT * FROM (SELECT count(DISTINCT u.user_id) AS inactive_users_with_usage FROM users u
JOIN usage_logs l ON l.user_id = u.user_id WHERE u.status = 'Inactive')) AS offending
UNION ALL
SELECT 'active_users_without_subscription' AS check_name, (SELECT * FROM (SELECT count(*) AS active_users_without_subscription FROM users u
WHERE u.status = 'Active' AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.user_id))) AS offending
UNION ALL
SELECT 'invalid_plan_changes' AS check_name, (SELECT * FROM (SELECT count(*) AS invalid_plan_changes FROM plan_changes WHERE old_plan_id = new_plan_id)) AS offending
