WITH active AS (
    SELECT cohort, date_diff('month', cohort, created_date) AS month_number,
           count(DISTINCT user_id) AS users
    FROM (${dated_activity}) JOIN (${signup_cohort}) USING (user_id)
    GROUP BY ALL
)
SELECT
    cohort, month_number, cohort_size, coalesce(users, 0) AS active_users,
    active_users / cohort_size AS retention
FROM (${cohort_months}) LEFT JOIN active USING (cohort, month_number)
