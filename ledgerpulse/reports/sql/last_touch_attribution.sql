SELECT
    transaction_id, payment.user_id, payment.created_date, amount_usd,
    sent.created_date AS notified_at, reason, channel
FROM (${completed_transactions}) payment
LEFT JOIN (FROM notifications WHERE reason NOTNULL) sent
    ON sent.user_id = payment.user_id AND sent.created_date < payment.created_date
    AND sent.created_date >= payment.created_date - INTERVAL 72 HOUR
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY notified_at DESC, reason, channel NULLS LAST
)
