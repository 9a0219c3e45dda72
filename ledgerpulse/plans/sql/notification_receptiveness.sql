WITH compared AS (
    SELECT *, 24 * avg_day_between_transaction AS usual, usual - time_between_transaction_notif AS d
    FROM (${notification_response}) LEFT JOIN (${activity_cadence}) USING (user_id)
)
SELECT
    user_id, time_between_transaction_notif, usual AS avg_time_between_transaction,
    if(abs(d) <= 24, 1, sign(d) * if(abs(d) <= 168, 3, 5))::BIGINT AS receptive_notif_in_hours
FROM compared
