WITH items AS (
    SELECT DISTINCT user_id, created_date, true AS is_send FROM notifications WHERE reason NOTNULL
    UNION ALL
    SELECT DISTINCT user_id, created_date, false FROM bank_transactions
),
sends AS (
    SELECT
        user_id, created_date, sum((NOT is_send)::INT) OVER history AS streak,
        NOT lead(is_send) OVER history
            AND lead(created_date) OVER history <= created_date + INTERVAL 72 HOUR AS answered
    FROM items
    WHERE user_id NOTNULL AND created_date NOTNULL
    WINDOW history AS (PARTITION BY user_id ORDER BY created_date, is_send)
    QUALIFY is_send
)
SELECT
    streak_position, count(*) AS nb_sent, count(DISTINCT user_id) AS nb_users,
    count(*) FILTER (answered) AS nb_answered, nb_answered / nb_sent AS response_rate
FROM (
    SELECT *, rank() OVER (PARTITION BY user_id, streak ORDER BY created_date) AS streak_position
    FROM sends
)
GROUP BY streak_position
