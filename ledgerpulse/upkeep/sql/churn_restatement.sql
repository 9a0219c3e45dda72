WITH current_users AS (${merge_user_updates}),
all_transactions AS (
    FROM bank_transactions
    UNION ALL BY NAME
    FROM (${load_transaction_lines}) ANTI JOIN bank_transactions USING (transaction_id)
    WHERE status = 'loaded'
),
current_transactions AS (
    WITH bank_transactions AS (FROM all_transactions)
    FROM (${merge_transaction_updates})
    JOIN (SELECT DISTINCT transaction_id, transactions_type FROM all_transactions)
    USING (transaction_id)
),
restated AS (
    WITH bank_users AS (FROM current_users), bank_transactions AS (FROM current_transactions)
    FROM (${churners}) SEMI JOIN bank_users USING (user_id)
),
stated AS (FROM (${churners}) SEMI JOIN bank_users USING (user_id))
SELECT
    user_id, restated.churned_date, restated.churned,
    stated.churned_date AS previous_churned_date, stated.churned AS previous_churned
FROM stated FULL JOIN restated USING (user_id)
WHERE stated.churned_date IS DISTINCT FROM restated.churned_date
    OR stated.churned IS DISTINCT FROM restated.churned
