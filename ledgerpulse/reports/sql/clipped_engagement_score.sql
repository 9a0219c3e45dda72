WITH RECURSIVE kpis AS MATERIALIZED (${engagement_score_kpi}),
passes (nb_rounds, kept) AS (
    SELECT 0::BIGINT, list(nb_trans_life_time) FILTER (nb_trans_life_time NOTNULL) FROM kpis
    UNION ALL
    SELECT nb_rounds + 1, [x FOR x IN kept IF abs(x - mean) <= reach]
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM passes)
    WHERE list_min(kept) < list_max(kept)
      AND greatest(mean - list_min(kept), list_max(kept) - mean) > reach
),
outcome AS (
    SELECT nb_rounds, list_min(kept) AS lowest, list_max(kept) AS highest
    FROM passes
    QUALIFY nb_rounds = max(nb_rounds) OVER ()
),
features AS (
    SELECT 'everyone' AS population, * REPLACE (
        if(nb_trans_life_time NOTNULL, least(greatest(nb_trans_life_time, lowest), highest), NULL)
            AS nb_trans_life_time
    )
    FROM kpis, outcome
)
SELECT user_id, nb_trans_life_time AS clipped_frequency, engagement_score, nb_rounds
FROM features JOIN (${scored_population}) USING (user_id)
