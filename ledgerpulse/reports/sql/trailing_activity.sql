WITH payments AS (
    SELECT DISTINCT transaction_id, user_id, created_date, amount_usd, visited
    FROM (${dated_activity})
    LEFT JOIN (
        SELECT DISTINCT transaction_id, ea_merchant_country AS visited
        FROM (${tag_cross_border})
        WHERE is_international = 1
    ) USING (transaction_id)
)
SELECT
    transaction_id, user_id, created_date,
    count(*) OVER recent AS nb_transactions_30d,
    coalesce(sum(amount_usd) OVER recent, 0)::DOUBLE AS amount_30d,
    count(DISTINCT visited) OVER recent AS foreign_countries_30d
FROM payments
WINDOW recent AS (
    PARTITION BY user_id ORDER BY epoch_us(created_date)
    RANGE BETWEEN 720 * 3600000000 - 1 PRECEDING AND CURRENT ROW
)
