WITH absences AS (
    SELECT
        user_id, lag(day) OVER (PARTITION BY user_id ORDER BY day) AS left_date, day AS return_date,
        return_date - left_date AS days_away
    FROM (SELECT DISTINCT user_id, created_date::DATE AS day FROM (${dated_activity}))
)
SELECT
    absences.*, churned_date - last_action_date AS threshold_days,
    (
        SELECT count(*) FROM notifications sent
        WHERE sent.user_id = absences.user_id
          AND sent.created_date::DATE BETWEEN left_date + 1 AND return_date
    ) AS nb_notifications
FROM absences JOIN (${churners}) USING (user_id)
WHERE days_away > threshold_days AND days_away > 1
