WITH payments AS (
    SELECT
        payment.*, country, transactions_state = 'COMPLETED' AS completed,
        alpha_3_code NOTNULL AND (alpha_2_code = country) IS NOT TRUE AS abroad
    FROM (${on_time_events}) payment
    LEFT JOIN bank_users USING (user_id)
    LEFT JOIN country_code ON alpha_3_code = ea_merchant_country
    WHERE transaction_id NOTNULL
)
SELECT
    date_trunc('hour', created_date) AS hour_start, country, count(*) AS nb_transactions,
    count(DISTINCT user_id) AS nb_users, count(*) FILTER (completed) AS nb_completed,
    coalesce(sum(amount_usd) FILTER (completed), 0)::DOUBLE AS amount,
    coalesce(sum(amount_usd) FILTER (completed AND abroad), 0)::DOUBLE AS international_amount
FROM payments
GROUP BY ALL
