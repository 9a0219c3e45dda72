SELECT
    plan,
    coalesce('transaction:' || transactions_type_1, 'notification:' || reason_1, 'signup')
        AS from_kind,
    coalesce('transaction:' || transactions_type, 'notification:' || reason, 'signup') AS to_kind,
    count(*) AS nb_events,
    count(*) / sum(count(*)) OVER (PARTITION BY plan, from_kind) AS probability,
    avg(hours_since_last_activity) AS avg_gap_hours
FROM (${previous_event}) JOIN bank_users USING (user_id)
WHERE hours_since_last_activity NOTNULL
GROUP BY plan, from_kind, to_kind
