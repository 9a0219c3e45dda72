SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY engagement_score DESC, user_id) AS place,
    user_id, engagement_score, count(*) OVER (PARTITION BY country) AS nb_candidates
FROM (${engagement_score_by_user}) JOIN (${churn_status}) USING (user_id)
WHERE engagement_score NOTNULL AND churned = 0
QUALIFY place <= 10
