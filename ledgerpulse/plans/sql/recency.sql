SELECT user_id, last_action_date, days_since_last_transaction
FROM (${churners}) SEMI JOIN bank_users USING (user_id)
