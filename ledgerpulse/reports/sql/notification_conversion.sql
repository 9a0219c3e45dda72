WITH waits AS (
    SELECT sent.user_id, reason, channel,
           epoch_us(min(payment.created_date) - sent.created_date) / 3600e6 AS hours
    FROM notifications sent
    LEFT JOIN (${dated_activity}) payment
        ON payment.user_id = sent.user_id AND payment.created_date > sent.created_date
        AND payment.created_date <= sent.created_date + INTERVAL 24 HOUR
    WHERE sent.user_id NOTNULL AND sent.created_date NOTNULL
    GROUP BY sent.user_id, sent.created_date, reason, channel
)
SELECT
    reason, channel, count(*) AS nb_sent, count(DISTINCT user_id) AS nb_users,
    count(hours) AS nb_converted, count(hours) / count(*) AS conversion_rate,
    avg(hours) AS avg_hours_to_convert
FROM waits
GROUP BY ALL
