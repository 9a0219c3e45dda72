WITH features AS (SELECT 'everyone' AS population, * FROM (${engagement_score_kpi}))
SELECT * EXCLUDE (population) FROM (${scored_population})
