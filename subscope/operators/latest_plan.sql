SELECT subscription_id, new_plan_id AS latest_plan FROM (
  SELECT subscription_id, new_plan_id,
         row_number() OVER (PARTITION BY subscription_id ORDER BY change_date DESC, change_id DESC) AS rn
  FROM plan_changes) WHERE rn = 1
