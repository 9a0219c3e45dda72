WITH names (feature) AS (SELECT feature FROM (${feature_moments}) UNION ALL SELECT 'churned'),
long AS (
    FROM (
        SELECT user_id, COLUMNS(* EXCLUDE (user_id))::DOUBLE
        FROM (${engagement_score_kpi})
        JOIN (SELECT user_id, churned FROM (${churn_status})) USING (user_id)
    ) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
),
ranked AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b, a.x AS x_a, b.x AS x_b,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM long a JOIN long b ON a.user_id = b.user_id AND a.feature < b.feature
    WINDOW by_a AS (PARTITION BY a.feature, b.feature ORDER BY a.x),
           by_b AS (PARTITION BY a.feature, b.feature ORDER BY b.x)
)
SELECT
    feature_a, feature_b, count(x_a) AS nb_users,
    if(min(x_a) < max(x_a) AND min(x_b) < max(x_b), corr(x_a, x_b), NULL) AS pearson,
    if(pearson NOTNULL, corr(rank_a, rank_b), NULL) AS spearman
FROM (FROM names a (feature_a) JOIN names b (feature_b) ON feature_a < feature_b)
LEFT JOIN ranked USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
