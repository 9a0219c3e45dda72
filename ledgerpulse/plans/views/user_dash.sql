WITH activity AS (
    SELECT
        user_id,
        to_date(min(created_date)) AS first_action_date,
        to_date(max(created_date)) AS last_action_date,
        count(*) AS nb_transactions,
        try_divide(double(sum(amount_usd)), count(amount_usd)) AS avg_amount_usd_completed
    FROM ${sources}.bank_transactions
    WHERE ${is_completed}
    GROUP BY ALL
    -- True for every user. Churn needs the last day, engagement the count as well. With both kept
    -- for each reader, the views in one query share a single scan and shuffle.
    HAVING nb_transactions > 0 OR last_action_date IS NOT NULL
),
messages AS (SELECT user_id, count(*) AS notif_count FROM ${sources}.notifications GROUP BY ALL),
profiles AS (
    SELECT
        *,
        ${age_year} - birth_year AS age,
        ${generation} AS generation,
        to_date(created_date) AS subscription_date,
        trunc(to_date(created_date), 'month') AS cohort,
        bigint(datediff(first_action_date, created_date)) AS days_sub_first,
        bigint(datediff(last_action_date, created_date)) AS days_sub_last
    FROM (SELECT ${user_columns} FROM ${sources}.bank_users)
    LEFT JOIN (SELECT user_id, devices_type FROM ${sources}.devices) USING (user_id)
    LEFT JOIN activity USING (user_id)
    LEFT JOIN messages USING (user_id)
    LEFT JOIN ${models}.ratio_amount USING (user_id)
)
SELECT ${profile_columns} FROM profiles
