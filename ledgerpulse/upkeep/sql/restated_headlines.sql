-- The models over all that has arrived before the day in `batch`, which the enclosing statement
-- defines; a null day stands for everything.
WITH arrived_transactions AS (
    FROM bank_transactions WHERE (loaded_at < (SELECT day FROM batch)) IS NOT FALSE
),
arrived_notifications AS (
    FROM notifications WHERE (loaded_at < (SELECT day FROM batch)) IS NOT FALSE
),
arrived_changes AS (FROM user_updates WHERE (changed_at < (SELECT day FROM batch)) IS NOT FALSE),
arrived_corrections AS (
    FROM (FROM transaction_updates UNION ALL BY NAME FROM line_updates)
    WHERE (changed_at < (SELECT day FROM batch)) IS NOT FALSE
),
arrived_lines AS (
    FROM transaction_lines WHERE (file_name < (SELECT 'export_' || day FROM batch)) IS NOT FALSE
),
current_users AS (WITH user_updates AS (FROM arrived_changes) FROM (${merge_user_updates})),
all_transactions AS (
    WITH transaction_lines AS (FROM arrived_lines)
    FROM arrived_transactions
    UNION ALL BY NAME
    FROM (${load_transaction_lines}) ANTI JOIN arrived_transactions USING (transaction_id)
    WHERE status = 'loaded'
),
current_transactions AS (
    WITH bank_transactions AS (FROM all_transactions),
        transaction_updates AS (FROM arrived_corrections)
    FROM (${merge_transaction_updates})
    JOIN (
        SELECT DISTINCT transaction_id, transactions_type, ea_merchant_country FROM all_transactions
    ) USING (transaction_id)
)
FROM (
    WITH bank_users AS (SELECT * EXCLUDE (last_changed_at) FROM current_users),
        bank_transactions AS (FROM current_transactions),
        notifications AS (FROM arrived_notifications)
    SELECT
        (SELECT number::BIGINT FROM batch) AS batch_number,
        user_id, global_amount, spend.ratio_international, plan, dash.nb_transactions, churned_date,
        churned, receptive_notif_in_hours, nb_international_country, engagement_score
    FROM (${scored_users})
    LEFT JOIN (${ratio_amount}) spend USING (user_id)
    LEFT JOIN (${user_dash}) dash USING (user_id)
    LEFT JOIN (${churners}) USING (user_id)
    LEFT JOIN (${engagement_score_kpi}) USING (user_id)
    WHERE user_id NOTNULL
)
