WITH events AS (
    SELECT 'bank_transactions' AS table_name, user_id, created_date, transactions_type AS kind,
           row_number() OVER (PARTITION BY bank_transactions) AS nth_copy
    FROM bank_transactions
    UNION ALL
    SELECT 'notifications', user_id, created_date, reason,
           row_number() OVER (PARTITION BY notifications)
    FROM notifications
),
counts AS (
    SELECT
        'bank_users' AS table_name, count(*) AS total_rows,
        count(*) - count(created_date) AS null_time,
        count(*) FILTER ((country IN (SELECT alpha_2_code FROM country_code)) IS NOT TRUE)
            AS unknown_country,
        count(*) - count(type_of_card) AS unknown_plan,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM devices)) AS no_device
    FROM bank_users JOIN (${plan_score}) USING (user_id)
    UNION ALL BY NAME
    SELECT
        'devices' AS table_name, count(*) AS total_rows,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM bank_users)) AS unknown_user
    FROM devices
    UNION ALL BY NAME
    SELECT
        table_name, count(nth_copy) AS total_rows,
        total_rows - count(events.user_id) AS null_user,
        total_rows - count(events.created_date) AS null_time,
        count(events.user_id) - count(bank_users.user_id) AS unknown_user,
        count(*) FILTER (events.created_date < bank_users.created_date) AS before_signup,
        total_rows - count(kind) AS null_kind,
        count(*) FILTER (nth_copy > 1) AS repeated
    FROM (VALUES ('bank_transactions'), ('notifications')) names (table_name)
    LEFT JOIN events USING (table_name)
    LEFT JOIN bank_users USING (user_id)
    GROUP BY table_name
    UNION ALL BY NAME
    SELECT
        'bank_transactions' AS table_name, count(*) AS total_rows,
        count(*) - count(amount_usd) AS null_amount,
        count(ea_merchant_country) - count(alpha_3_code) AS unknown_country
    FROM bank_transactions LEFT JOIN country_code ON alpha_3_code = ea_merchant_country
)
SELECT table_name, check_name, failing_rows, total_rows
FROM counts UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
