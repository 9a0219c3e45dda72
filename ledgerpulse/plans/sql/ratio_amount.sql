WITH totals (user_id, abroad, home, everywhere) AS (
    SELECT user_id, sum(international_amount)::DOUBLE, sum(national_amount)::DOUBLE,
           sum(amount_usd)::DOUBLE
    FROM (${tag_cross_border})
    GROUP BY ALL
)
SELECT
    user_id, abroad AS international_amount, home AS national_amount, everywhere AS global_amount,
    abroad / nullif(everywhere, 0) AS ratio_international,
    home / nullif(everywhere, 0) AS ratio_national
FROM totals
