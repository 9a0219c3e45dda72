SELECT
    user_id, bucket, count(*) AS nb_events,
    min(gap) AS min_gap_hours, max(gap) AS max_gap_hours, avg(gap) AS avg_gap_hours
FROM (
    SELECT *, ntile(5) OVER (PARTITION BY user_id ORDER BY gap NULLS FIRST) AS bucket
    FROM (${activity_gaps})
    WHERE user_id NOTNULL
)
GROUP BY ALL
