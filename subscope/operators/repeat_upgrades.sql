SELECT subscription_id, count(*) AS upgrade_count FROM plan_changes
WHERE change_type = 'Upgrade' GROUP BY subscription_id HAVING count(*) > 1
