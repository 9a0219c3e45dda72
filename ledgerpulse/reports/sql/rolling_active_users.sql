WITH days AS (SELECT DISTINCT user_id, created_date::DATE AS day FROM (${dated_activity})),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM days
)
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN days ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
