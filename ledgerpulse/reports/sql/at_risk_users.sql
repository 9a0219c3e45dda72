SELECT
    user_id, churned_date, churned_date - DATE '2019-05-16' AS days_left, global_amount,
    CASE 1 WHEN attributes_notifications_marketing_push THEN 'PUSH'
           WHEN attributes_notifications_marketing_email THEN 'EMAIL' END AS channel,
    last_notified_at,
    row_number() OVER (ORDER BY global_amount DESC NULLS LAST, user_id) AS priority
FROM bank_users
JOIN (${churners}) USING (user_id)
LEFT JOIN (${ratio_amount}) USING (user_id)
LEFT JOIN (
    SELECT user_id, max(created_date) AS last_notified_at FROM notifications GROUP BY ALL
) USING (user_id)
WHERE churned = 0 AND churned_date <= '2019-05-30'
