WITH arrivals AS (
    SELECT user_id, max(loaded_at) AS latest
    FROM (FROM bank_transactions UNION ALL BY NAME FROM notifications)
    GROUP BY ALL
)
SELECT
    user_id, first_action_date, last_action_date, days_sub_first, days_sub_last, nb_transactions,
    avg_amount_usd_completed, ratio_international, notif_count,
    CASE WHEN latest >= '2019-05-01' THEN 3 WHEN latest >= '2019-04-01' THEN 2 ELSE 1 END::BIGINT
        AS last_batch
FROM (${user_dash}) LEFT JOIN arrivals USING (user_id)
