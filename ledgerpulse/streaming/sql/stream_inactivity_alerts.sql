SELECT
    user_id, created_date AS last_active_at, created_date + INTERVAL 720 HOUR AS alert_at,
    lead(created_date) OVER (PARTITION BY user_id ORDER BY created_date) AS returned_at
FROM (
    SELECT DISTINCT user_id, created_date FROM (${on_time_events})
    WHERE transactions_state = 'COMPLETED'
)
QUALIFY coalesce(returned_at, max(created_date) OVER ()) > alert_at
