WITH corrections AS (
    SELECT
        transaction_id,
        arg_max(transactions_state, (changed_at, update_id)) AS new_state,
        arg_max(amount_usd, (changed_at, update_id)) AS new_amount,
        count(*) AS updates, max(changed_at) AS last_changed_at
    FROM (SELECT DISTINCT * FROM transaction_updates)
    GROUP BY ALL
)
SELECT DISTINCT
    transaction_id, user_id, created_date,
    coalesce(new_state, transactions_state) AS transactions_state,
    coalesce(new_amount, amount_usd)::DECIMAL(18, 2) AS amount_usd,
    coalesce(updates, 0) AS updates_applied, last_changed_at
FROM bank_transactions LEFT JOIN corrections USING (transaction_id)
