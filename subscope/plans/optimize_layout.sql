SELECT 'plans' AS table_name, count(*) AS row_count FROM plans
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'cancellations', count(*) FROM cancellations
UNION ALL SELECT 'plan_changes', count(*) FROM plan_changes
UNION ALL SELECT 'usage_logs', count(*) FROM usage_logs
UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
