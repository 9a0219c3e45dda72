WITH segmented AS (
    SELECT
        churned, churn.last_action_date, day_when_churned,
        unnest(map_entries(MAP {
            'country': country, 'generation': generation, 'plan': plan,
            'devices_type': devices_type,
            'user_settings_crypto_unlocked': user_settings_crypto_unlocked::VARCHAR,
            'attributes_notifications_marketing_push':
                attributes_notifications_marketing_push::VARCHAR,
            'attributes_notifications_marketing_email':
                attributes_notifications_marketing_email::VARCHAR,
            'all': NULL
        })) AS entry
    FROM (${user_dash}) JOIN (${churners}) churn USING (user_id)
)
SELECT
    entry.key AS dimension, entry.value AS segment, count(*) AS nb_users,
    count(*) FILTER (churned = 1) AS churned_users,
    count(*) - count(last_action_date) AS never_active_users,
    avg(churned) AS churn_rate, median(day_when_churned) AS median_days_to_churn
FROM segmented
GROUP BY ALL
