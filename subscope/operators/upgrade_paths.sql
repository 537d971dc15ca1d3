SELECT old_plan_id, new_plan_id, count(*) AS change_count FROM plan_changes
WHERE change_type = 'Upgrade' GROUP BY old_plan_id, new_plan_id ORDER BY change_count DESC
