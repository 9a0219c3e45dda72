SELECT *
FROM (${activity_summary}) FULL JOIN (${notification_count}) USING (user_id)
WHERE user_id NOTNULL
