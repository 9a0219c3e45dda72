WITH ranked AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY engagement_score) - 1) // count(*) OVER () AS decile
    FROM (${scored_users}) JOIN (${churners}) USING (user_id)
    WHERE engagement_score NOTNULL
)
SELECT
    decile, count(*) AS nb_users, min(engagement_score) AS min_score,
    max(engagement_score) AS max_score, count(*) FILTER (churned = 1) AS churned_users,
    avg(churned) AS churn_rate
FROM ranked
GROUP BY ALL
