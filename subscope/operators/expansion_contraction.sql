SELECT c.change_type, CAST(sum(n.price - o.price) AS BIGINT) AS revenue_change
FROM plan_changes c JOIN plans o ON o.plan_id = c.old_plan_id JOIN plans n ON n.plan_id = c.new_plan_id
GROUP BY c.change_type
