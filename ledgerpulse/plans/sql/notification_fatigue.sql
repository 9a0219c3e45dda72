SELECT
    user_id,
    count(reason) AS nb_notifications,
    count(reason) FILTER (reason_1 NOTNULL) AS notification_pairs,
    -- The scores for 0, 1, 2, 3 and more pairs.
    ([5, 1, 0, -2, -5])[least(notification_pairs, 4) + 1]::BIGINT AS consecutive_notification
FROM (${previous_event})
GROUP BY user_id
