SELECT user_id, sum(wait)::DOUBLE / count(wait) AS time_between_transaction_notif
FROM (
    SELECT
        user_id,
        if(transactions_type NOTNULL AND reason_1 NOTNULL, hours_since_last_activity, NULL) AS wait
    FROM (${previous_event})
)
GROUP BY ALL
