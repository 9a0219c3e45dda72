SELECT
    date_trunc('month', payment.created_date)::DATE AS month_start,
    CASE WHEN ea_merchant_country IS NULL THEN 'no_country'
         WHEN alpha_3_code IS NULL THEN 'unknown_code'
         WHEN alpha_2_code = country THEN 'national'
         WHEN alpha_2_code <> country THEN 'international'
         ELSE 'assumed_international' END AS outcome,
    count(*) AS nb_transactions, coalesce(sum(amount_usd), 0)::DOUBLE AS amount
FROM (${completed_transactions}) payment
LEFT JOIN country_code ON alpha_3_code = ea_merchant_country
LEFT JOIN bank_users USING (user_id)
GROUP BY ALL
