SELECT count(*) AS invalid_plan_changes FROM plan_changes WHERE old_plan_id = new_plan_id
