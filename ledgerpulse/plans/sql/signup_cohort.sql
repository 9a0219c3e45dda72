SELECT
    user_id,
    created_date::DATE AS subscription_date,
    date_trunc('month', created_date)::DATE AS cohort
FROM bank_users
