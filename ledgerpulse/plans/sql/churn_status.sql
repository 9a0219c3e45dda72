SELECT user_id, month_when_churned, day_when_churned, churned
FROM (${churners}) SEMI JOIN bank_users USING (user_id)
