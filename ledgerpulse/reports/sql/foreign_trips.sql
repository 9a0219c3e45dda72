WITH payments AS (
    SELECT *, created_date::DATE AS day FROM (${tag_cross_border})
    WHERE country NOTNULL AND created_date NOTNULL
),
starts AS (
    SELECT user_id, ea_merchant_country, day AS start_date
    FROM payments
    WHERE is_international = 1
    QUALIFY (day - lag(day) OVER (PARTITION BY user_id, ea_merchant_country ORDER BY day) <= 3)
        IS NOT TRUE
),
trips AS (
    SELECT
        starts.*, max(day) AS end_date, count(*) AS nb_transactions,
        coalesce(sum(amount_usd), 0)::DOUBLE AS amount
    FROM payments
    ASOF JOIN starts
        ON starts.user_id = payments.user_id
        AND starts.ea_merchant_country = payments.ea_merchant_country AND day >= start_date
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM payments
    WHERE payments.user_id = trips.user_id AND is_international = 0
      AND day BETWEEN start_date AND end_date
) AS home_transactions
FROM trips
