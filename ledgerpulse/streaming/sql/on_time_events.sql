SELECT *
FROM (FROM bank_transactions UNION ALL BY NAME FROM notifications)
WHERE user_id NOTNULL AND loaded_at <= created_date + INTERVAL 48 HOUR
