WITH closed AS (
    SELECT user_id FROM user_updates
    GROUP BY ALL HAVING arg_max(change_type, (changed_at, update_id)) = 'DELETE'
), line_users AS (
    SELECT trim(split_part(raw_line, ',', 2), ' ') AS field FROM transaction_lines
), owned(table_name, user_id, referred_by) AS (
    SELECT 'bank_users', user_id, referred_by FROM bank_users
    UNION ALL SELECT 'user_updates', user_id, referred_by FROM user_updates
    UNION ALL SELECT 'devices', user_id, NULL FROM devices
    UNION ALL SELECT 'bank_transactions', user_id, NULL FROM bank_transactions
    UNION ALL SELECT 'notifications', user_id, NULL FROM notifications
    UNION ALL SELECT 'campaign_assignments', user_id, NULL FROM campaign_assignments
    UNION ALL SELECT 'campaign_transactions', user_id, NULL FROM campaign_transactions
    UNION ALL SELECT 'transaction_updates', user_id, NULL FROM transaction_updates
        LEFT JOIN (SELECT DISTINCT transaction_id, user_id FROM bank_transactions)
        USING (transaction_id)
    UNION ALL SELECT 'transaction_lines',
        CASE WHEN regexp_full_match(field, '[0-9]{1,18}') THEN field::BIGINT END, NULL
        FROM line_users
), counted AS (
    SELECT
        table_name, count(*) AS seen, count(owner.user_id) AS erased,
        count(inviter.user_id) FILTER (owner.user_id IS NULL) AS unlinked
    FROM owned
    LEFT JOIN closed owner ON owner.user_id = owned.user_id
    LEFT JOIN closed inviter ON inviter.user_id = referred_by
    GROUP BY table_name
)
SELECT
    table_name, coalesce(seen, 0) AS rows_before, coalesce(erased, 0) AS rows_erased,
    coalesce(unlinked, 0) AS rows_unlinked, coalesce(seen - erased, 0) AS rows_after
FROM unnest([
    'bank_users', 'devices', 'bank_transactions', 'notifications', 'user_updates',
    'transaction_updates', 'transaction_lines', 'campaign_assignments', 'campaign_transactions'
]) listed(table_name)
LEFT JOIN counted USING (table_name)
