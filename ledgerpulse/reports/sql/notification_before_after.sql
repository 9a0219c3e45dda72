WITH near AS (
    SELECT sent.user_id, sent_at, reason, paid_at, amount_usd
    FROM (SELECT DISTINCT user_id, created_date AS sent_at, reason FROM notifications) sent
    LEFT JOIN (
        SELECT DISTINCT transaction_id, user_id, created_date AS paid_at, amount_usd
        FROM (${dated_activity})
    ) payment
        ON payment.user_id = sent.user_id
        AND paid_at BETWEEN sent_at - INTERVAL 168 HOUR AND sent_at + INTERVAL 168 HOUR
    WHERE sent.user_id NOTNULL AND sent_at NOTNULL
)
SELECT
    reason, count(DISTINCT (user_id, sent_at)) AS nb_sent,
    count(*) FILTER (paid_at < sent_at) AS transactions_before,
    count(*) FILTER (paid_at > sent_at) AS transactions_after,
    coalesce(sum(amount_usd) FILTER (paid_at < sent_at), 0)::DOUBLE AS amount_before,
    coalesce(sum(amount_usd) FILTER (paid_at > sent_at), 0)::DOUBLE AS amount_after,
    transactions_after / nullif(transactions_before, 0) AS lift
FROM near
GROUP BY reason
