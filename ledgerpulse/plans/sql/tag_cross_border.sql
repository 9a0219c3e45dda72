SELECT
    transaction_id, user_id, payment.created_date, ea_merchant_country, country,
    ((alpha_2_code = country) IS NOT TRUE)::BIGINT AS is_international,
    amount_usd,
    if(is_international = 1, amount_usd, 0)::DECIMAL(18, 2) AS international_amount,
    if(is_international = 0, amount_usd, 0)::DECIMAL(18, 2) AS national_amount
FROM (FROM bank_transactions WHERE transactions_state = 'COMPLETED') payment
JOIN country_code ON ea_merchant_country = alpha_3_code
LEFT JOIN bank_users USING (user_id)
