SELECT user_id, count(*) AS notif_count FROM notifications GROUP BY ALL
