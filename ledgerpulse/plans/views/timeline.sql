SELECT user_id, created_date, false AS is_transaction, false AS is_notification
FROM ${sources}.bank_users
UNION ALL
SELECT user_id, created_date, transactions_type IS NOT NULL, false FROM ${sources}.bank_transactions
UNION ALL
SELECT user_id, created_date, false, reason IS NOT NULL FROM ${sources}.notifications
