WITH good_subs AS (
  SELECT s.subscription_id FROM subscriptions s
  WHERE EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
    AND EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = s.plan_id)
)
SELECT 'subscriptions' AS child_table, s.subscription_id AS child_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id) THEN 'missing_user'
            ELSE 'missing_plan' END AS reject_reason
FROM subscriptions s
WHERE s.subscription_id NOT IN (SELECT subscription_id FROM good_subs)
UNION ALL
SELECT 'payments', payment_id, 'missing_subscription' FROM payments
WHERE subscription_id NOT IN (SELECT subscription_id FROM good_subs)
UNION ALL
SELECT 'cancellations', cancellation_id, 'missing_subscription' FROM cancellations
WHERE subscription_id NOT IN (SELECT subscription_id FROM good_subs)
UNION ALL
SELECT 'plan_changes', change_id, 'missing_subscription' FROM plan_changes
WHERE subscription_id NOT IN (SELECT subscription_id FROM good_subs)
UNION ALL
SELECT 'usage_logs', usage_id, 'missing_user' FROM usage_logs l
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = l.user_id)
UNION ALL
SELECT 'support_tickets', ticket_id, 'missing_user' FROM support_tickets t
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id)
