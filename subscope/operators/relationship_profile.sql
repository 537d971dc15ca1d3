SELECT 'subscriptions' AS child_table, 'users' AS parent_table,
  (SELECT count(*) FROM subscriptions) AS child_rows,
  (SELECT count(*) FROM subscriptions x WHERE NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id)) AS orphan_rows,
  (SELECT coalesce(max(n), 0) FROM (SELECT x.user_id, count(*) AS n FROM subscriptions x
     WHERE EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id) GROUP BY x.user_id)) AS max_fanout
UNION ALL
SELECT 'subscriptions' AS child_table, 'plans' AS parent_table,
  (SELECT count(*) FROM subscriptions) AS child_rows,
  (SELECT count(*) FROM subscriptions x WHERE NOT EXISTS (SELECT 1 FROM plans y WHERE y.plan_id = x.plan_id)) AS orphan_rows,
  (SELECT coalesce(max(n), 0) FROM (SELECT x.plan_id, count(*) AS n FROM subscriptions x
     WHERE EXISTS (SELECT 1 FROM plans y WHERE y.plan_id = x.plan_id) GROUP BY x.plan_id)) AS max_fanout
UNION ALL
SELECT 'payments' AS child_table, 'subscriptions' AS parent_table,
  (SELECT count(*) FROM payments) AS child_rows,
  (SELECT count(*) FROM payments x WHERE NOT EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id)) AS orphan_rows,
  (SELECT coalesce(max(n), 0) FROM (SELECT x.subscription_id, count(*) AS n FROM payments x
     WHERE EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id) GROUP BY x.subscription_id)) AS max_fanout
UNION ALL
SELECT 'cancellations' AS child_table, 'subscriptions' AS parent_table,
  (SELECT count(*) FROM cancellations) AS child_rows,
  (SELECT count(*) FROM cancellations x WHERE NOT EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id)) AS orphan_rows,
  (SELECT coalesce(max(n), 0) FROM (SELECT x.subscription_id, count(*) AS n FROM cancellations x
     WHERE EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id) GROUP BY x.subscription_id)) AS max_fanout
UNION ALL
SELECT 'plan_changes' AS child_table, 'subscriptions' AS parent_table,
  (SELECT count(*) FROM plan_changes) AS child_rows,
  (SELECT count(*) FROM plan_changes x WHERE NOT EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id)) AS orphan_rows,
  (SELECT coalesce(max(n), 0) FROM (SELECT x.subscription_id, count(*) AS n FROM plan_changes x
     WHERE EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id) GROUP BY x.subscription_id)) AS max_fanout
UNION ALL
SELECT 'usage_logs' AS child_table, 'users' AS parent_table,
  (SELECT count(*) FROM usage_logs) AS child_rows,
  (SELECT count(*) FROM usage_logs x WHERE NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id)) AS orphan_rows,
  (SELECT coalesce(max(n), 0) FROM (SELECT x.user_id, count(*) AS n FROM usage_logs x
     WHERE EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id) GROUP BY x.user_id)) AS max_fanout
UNION ALL
SELECT 'support_tickets' AS child_table, 'users' AS parent_table,
  (SELECT count(*) FROM support_tickets) AS child_rows,
  (SELECT count(*) FROM support_tickets x WHERE NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id)) AS orphan_rows,
  (SELECT coalesce(max(n), 0) FROM (SELECT x.user_id, count(*) AS n FROM support_tickets x
     WHERE EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id) GROUP BY x.user_id)) AS max_fanout
