SELECT c.subscription_id, c.change_date, c.change_type, o.plan_name AS old_plan, n.plan_name AS new_plan
FROM plan_changes c JOIN plans o ON o.plan_id = c.old_plan_id JOIN plans n ON n.plan_id = c.new_plan_id
