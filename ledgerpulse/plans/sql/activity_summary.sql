SELECT
    user_id,
    min(created_date)::DATE AS first_action_date,
    max(created_date)::DATE AS last_action_date,
    count(*) AS nb_transactions,
    sum(amount_usd)::DOUBLE / count(amount_usd) AS avg_amount_usd_completed
FROM (${completed_transactions})
GROUP BY ALL
