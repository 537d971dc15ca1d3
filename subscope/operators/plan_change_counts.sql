SELECT change_type, count(*) AS total_changes FROM plan_changes GROUP BY change_type
