WITH events AS (${on_time_events})
SELECT
    sent.user_id, sent.created_date AS notified_at, sent.reason,
    payment.transaction_id, payment.created_date AS answered_at
FROM events sent
LEFT JOIN (FROM events WHERE transactions_state = 'COMPLETED') payment
    ON payment.user_id = sent.user_id AND payment.created_date > sent.created_date
    AND payment.created_date <= sent.created_date + INTERVAL 24 HOUR
WHERE sent.reason NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sent.user_id, notified_at, sent.reason ORDER BY answered_at, payment.transaction_id
)
