WITH actions AS (SELECT user_id, created_date FROM (${total_timeline}) WHERE reason IS NULL),
instants AS (
    SELECT
        user_id, created_date,
        lag(if(count(*) = 1, created_date, NULL))
            OVER (PARTITION BY user_id ORDER BY created_date NULLS FIRST) AS time_before
    FROM actions
    GROUP BY user_id, created_date
)
SELECT user_id, date_diff('hour', time_before, created_date) AS gap
FROM actions LEFT JOIN instants USING (user_id, created_date)
