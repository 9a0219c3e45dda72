SELECT user_id, created_date, transactions_type, reason, hours_since_last_activity
FROM (${previous_event})
