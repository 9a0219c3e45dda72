WITH leaving AS (
    SELECT cohort, greatest(coalesce(month_when_churned, 0), 0) AS month_number, count(*) AS users
    FROM (${churners})
    WHERE churned = 1
    GROUP BY ALL
)
SELECT
    cohort, month_number, cohort_size, coalesce(users, 0) AS churned_users,
    (sum(coalesce(users, 0)) OVER (PARTITION BY cohort ORDER BY month_number))::BIGINT
        AS cumulative_churned,
    (cohort_size - cumulative_churned) / cohort_size AS remaining_share
FROM (${cohort_months}) LEFT JOIN leaving USING (cohort, month_number)
