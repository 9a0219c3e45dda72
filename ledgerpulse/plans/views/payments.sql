-- Completed spend per user and listed merchant country. Adding up comes before the joins, so that a
-- large account is a few rows in them.
SELECT user_id, amount, (alpha_2_code = country) IS NOT TRUE AS abroad
FROM (
    SELECT user_id, ea_merchant_country AS alpha_3_code, sum(amount_usd) AS amount
    FROM ${sources}.bank_transactions
    WHERE ${is_completed}
    GROUP BY ALL
)
JOIN ${sources}.country_code USING (alpha_3_code)
LEFT JOIN ${sources}.bank_users USING (user_id)
