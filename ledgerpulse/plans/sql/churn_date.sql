SELECT user_id, last_action_date, churned_date
FROM (${churners}) SEMI JOIN bank_users USING (user_id)
