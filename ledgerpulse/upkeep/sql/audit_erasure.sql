WITH closed AS (
    SELECT user_id, max(changed_at) AS closed_at FROM user_updates
    GROUP BY user_id HAVING arg_max(change_type, (changed_at, update_id)) = 'DELETE'
), line_users AS (
    SELECT trim(split_part(raw_line, ',', 2), ' ') AS field FROM transaction_lines
), named(place, user_id, owns) AS (
    SELECT 'bank_users', user_id, true FROM bank_users
    UNION ALL SELECT 'bank_users', referred_by, false FROM bank_users
    UNION ALL SELECT 'user_updates', user_id, true FROM user_updates
    UNION ALL SELECT 'user_updates', referred_by, false FROM user_updates
    UNION ALL SELECT 'devices', user_id, true FROM devices
    UNION ALL SELECT 'bank_transactions', user_id, true FROM bank_transactions
    UNION ALL SELECT 'notifications', user_id, true FROM notifications
    UNION ALL SELECT 'campaign_assignments', user_id, true FROM campaign_assignments
    UNION ALL SELECT 'campaign_transactions', user_id, true FROM campaign_transactions
    UNION ALL SELECT 'transaction_lines',
        CASE WHEN regexp_full_match(field, '[0-9]{1,18}') THEN field::BIGINT END, true
        FROM line_users
)
SELECT
    user_id, closed_at, count(*) FILTER (owns) AS own_rows,
    count(*) FILTER (NOT owns) AS invitee_rows, count(DISTINCT place) AS places,
    count(place) = 0 AS erased
FROM closed LEFT JOIN named USING (user_id)
GROUP BY user_id, closed_at
