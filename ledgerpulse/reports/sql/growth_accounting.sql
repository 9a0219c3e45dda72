WITH users AS (
    SELECT list(DISTINCT date_trunc('month', created_date)) AS months
    FROM (${dated_activity})
    GROUP BY user_id
),
calendar AS (
    SELECT
        unnest(generate_series(min(list_min(months)), max(list_max(months)), INTERVAL 1 MONTH)) AS m
    FROM users
),
states AS (
    SELECT m, m IN months AS is_active, (m - INTERVAL 1 MONTH) IN months AS was_active,
           m = list_min(months) AS is_new
    FROM calendar, users
)
SELECT
    m::DATE AS month_start,
    count(*) FILTER (is_active) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_active AND was_active) AS retained_users,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_users,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM states
GROUP BY ALL
