WITH sorted AS (
    SELECT user_id, count(*) AS n, list(gap ORDER BY gap NULLS FIRST) AS gaps,
           sum(gap)::DOUBLE / count(gap) AS mean_gap
    FROM (${activity_gaps})
    GROUP BY ALL
)
SELECT
    user_id, n AS nb_events,
    if(n < 4, 0, coalesce(gaps[(4 * n + 4) // 5], 0)) / 24 AS _80th_percentile,
    mean_gap / 24 AS avg_day_between_transaction
FROM sorted
