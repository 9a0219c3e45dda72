SELECT user_id, created_date, NULL::VARCHAR AS transactions_type, NULL::VARCHAR AS reason
FROM bank_users
UNION ALL
SELECT user_id, created_date, transactions_type, NULL FROM bank_transactions
UNION ALL
SELECT user_id, created_date, NULL, reason FROM notifications
