WITH instants AS (
    SELECT
        user_id, created_date, count(reason) AS notifications,
        lag(count(*) = 1 AND count(reason) = 1, 1, false)
            OVER (PARTITION BY user_id ORDER BY created_date) AS after_notification
    FROM (${on_time_events})
    GROUP BY user_id, created_date
)
SELECT
    user_id,
    sum(if(after_notification, notifications, 0))::BIGINT AS notification_pairs,
    ([5, 1, 0, -2, -5])[least(notification_pairs, 4) + 1]::BIGINT AS consecutive_notification,
    max(created_date) AS last_event_at
FROM instants
GROUP BY user_id
