WITH corridors AS (
    SELECT
        date_trunc('month', created_date)::DATE AS month_start, country, ea_merchant_country,
        count(*) AS nb_transactions, count(DISTINCT user_id) AS nb_users,
        coalesce(sum(amount_usd), 0) AS total
    FROM (${tag_cross_border})
    WHERE is_international = 1
    GROUP BY ALL
)
SELECT
    * EXCLUDE (total), total::DOUBLE AS amount,
    amount / nullif(sum(total) OVER origin, 0)::DOUBLE AS amount_share,
    rank() OVER (origin ORDER BY total DESC) AS place
FROM corridors
WINDOW origin AS (PARTITION BY month_start, country)
